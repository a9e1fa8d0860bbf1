import os
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import sampled_pieces


@pytest.fixture(scope="module")
def lattice(tokenizer_dir):
    return sampled_pieces.PieceLattice(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def all_segmentations(lattice, text):
    """Every segmentation with its probability, by walking the whole lattice."""
    out = {(): 1.0}
    for word in map(lattice.word, sampled_pieces._words(text)):
        done, walk = {}, [((), 0, 1.0)]
        while walk:
            ids, at, p = walk.pop()
            if at == len(word):
                done[ids] = p
                continue
            walk += [(ids + e[0], e[1], p * e[2]) for e in word[at][1]]
        out = {a + b: p * q for a, p in out.items() for b, q in done.items()}
    return out


def test_decoding_gives_the_text(lattice):
    for text in ["two words", "  spaces  inside ", "é漢😀\n\ttab", "a" * 3000, "x", " ", "word " * 2000, "▁"]:
        samples = sampled_pieces.segmentations(text, "k", lattice, 4)
        assert len({tuple(ids) for ids, _, _ in samples}) == len(samples)
        for ids, _, chance in samples:
            assert lattice.decode(ids) == text.replace("▁", " ")
            assert 0 < chance <= 1


def test_first_samples_follow_the_probabilities(lattice):
    want = all_segmentations(lattice, "to be")
    assert sum(want.values()) == pytest.approx(1)
    n = 6000
    runs = [sampled_pieces.segmentations("to be", str(i), lattice, 2) for i in range(n)]
    first = Counter(tuple(r[0][0]) for r in runs)
    second = Counter(tuple(r[1][0]) for r in runs)
    for ids, p in want.items():
        assert first[ids] / n == pytest.approx(p, abs=0.03)
        # Without replacement: drawn second after any other first one.
        q = sum(o * p / (1 - o) for other, o in want.items() if other != ids)
        assert second[ids] / n == pytest.approx(q, abs=0.03)


def test_inclusion_chances_give_unbiased_sums(lattice):
    want = all_segmentations(lattice, "the end")
    estimates = [sum(np.exp(p) * len(ids) / chance for ids, p, chance in
                     sampled_pieces.segmentations("the end", str(i), lattice, 4)) for i in range(4000)]
    assert np.mean(estimates) == pytest.approx(sum(p * len(ids) for ids, p in want.items()), rel=0.05)


def test_all_segmentations_of_a_short_text_are_found(lattice):
    want = all_segmentations(lattice, "an")
    got = sampled_pieces.segmentations("an", "k", lattice, 50)
    assert {tuple(ids) for ids, _, _ in got} == set(want)
    assert all(chance == 1 for *_, chance in got)


def test_odd_rows(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, None, 1), (None, "", 1), (2, "hello there", 1), (2, "hello there", 1)],
                                 "conv_id long, text string, sample int")
    got = sampled_pieces.sampled(rows, ["conv_id"], path, 2).toPandas()
    assert len(got) == 6
    twice = got[got.conv_id == 2]
    assert twice.piece_ids.map(tuple).nunique() == 2
    assert sampled_pieces.sampled(rows.limit(0), ["conv_id"], path).count() == 0


def test_conversations_decode(spark, data_dir, lattice):
    base = os.path.join(data_dir, "odd")
    texts = spark.read.parquet(f"{base}/conversations.parquet").toPandas()
    got = sampled_pieces.conversation_samples(spark, base).toPandas()
    assert sorted(lattice.decode(list(map(int, x))) for x in got[got["sample"] == 1].piece_ids) == sorted(texts.text.fillna(""))
