import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from ledgerline.llm import ngram_scores


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^ \t-\r]+", lower), "\n"]


def by_hand(texts, learned, weights):
    """Base score and score of each text under given weights."""
    single, pair = Counter(), Counter()
    for t in learned:
        words = words_of(t)
        single.update([" ", *words])
        pair.update(zip([" ", *words], words))
    total = sum(n for w, n in single.items() if w != " ")
    kinds = len(single) - (1 if learned else 0)

    def chance(before, word):
        even, own, behind = weights[single[before].bit_length()]
        return (even / (kinds + 1) + own * single[word] / max(total, 1)
                + behind * pair[before, word] / max(single[before], 1))

    rows = []
    for t in texts:
        words = words_of(t)
        rows.append((len(words), sum(single[w] > 0 for w in words), total,
                     sum(log10((single[w] + 1) / (total + kinds + 1)) for w in words),
                     sum(log10(chance(a, b)) for a, b in zip([" ", *words], words))))
    known = sorted(w for w in single if w != " ")  # the end comes first and is followed by nothing
    if learned:  # a word's successors share one whole chance, the unknown one included
        assert sum(chance(known[-1], w) for w in [*known, "never seen"]) == pytest.approx(1)
    return rows


def test_scores_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "PART_BYTES", 3000)
    monkeypatch.setattr(ngram_scores, "BUCKET_BYTES", 2000)
    used = []
    fit = ngram_scores.fit_weights
    monkeypatch.setattr(ngram_scores, "fit_weights", lambda *a: used.append(fit(*a)) or used[-1])
    draw = random.Random(0)
    texts = [None, "", "\x0b\n", "É É a\xa0b", "one very long text " * 2000]
    texts += ["Same text, many times"] * 300
    texts += [" ".join(f"W{int(draw.paretovariate(1))}" for _ in range(draw.randint(1, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 1, 2.0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, part int, score double").repartition(3)
    got = ngram_scores.with_log_probability(docs, "doc_id % 4 > 0").toPandas().sort_values("doc_id")
    assert got.doc_id.tolist() == list(range(len(texts)))
    want = by_hand(texts, [t for i, t in enumerate(texts) if i % 4], used[0])
    for row, expected in zip(got.itertuples(index=False), want):
        assert tuple(row[1:]) == pytest.approx(expected)
    held_out = got[got.doc_id % 4 == 0]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_weights_make_the_cases_likeliest():
    draw = np.random.default_rng(0)
    shares = np.stack([np.ones(4000), draw.exponential(5, 4000), draw.exponential(5, 4000) * (draw.random(4000) < 0.5)], 1)
    ranges, times = draw.integers(1, 3, 4000), draw.integers(1, 1000, 4000).astype(float)
    weights = ngram_scores.fit_weights(ranges, shares, times)
    assert weights.sum(1) == pytest.approx(1) and weights[0, 2] == 0

    def gain(w):
        return (times * np.log((shares * w[ranges]).sum(1))).sum()

    for _ in range(200):
        other = weights + draw.normal(0, 0.05, weights.shape) * (weights > 0)
        other = np.abs(other) / np.abs(other).sum(1, keepdims=True)
        assert gain(other) <= gain(weights) + 1


def test_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    for row in ngram_scores.with_log_probability(docs, "doc_id > 5").collect():
        assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, pytest.approx(0))
    assert ngram_scores.with_log_probability(docs.limit(0)).count() == 0
