import math
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import packing

SCHEMA = "doc_id long, text string, start string, id int"


def pack(spark, texts, path, window):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return packing.packed(spark.createDataFrame(rows, SCHEMA), path, window).toPandas()


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", " ", "the same text", "the same text", "a  b\n c　 d", "é漢😀" * 9,
             "one very long text about packing " * 400, *(f"number {i} of the texts" for i in range(90))]
    got = pack(spark, texts, path, 64)
    for i, text in enumerate(texts):
        pieces = got[got.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.token_ids), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert (pieces.doc_tokens == len(ids)).all()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        size = int(sequence.length.sum())
        assert size <= 64 and size & (size - 1) == 0


def test_a_sequence_holds_related_documents():
    words = np.arange(1000, dtype="<u2")
    about = [words[100 * (i % 4) + np.arange(5) + i // 8] for i in range(24)]
    packer = packing._Packer(32, 0)
    parts = [*packing._pack_shard(list(range(24)), about, packer), *packer.finish()]
    topics = {}
    for doc, _, _, _, sequence, _ in parts:
        topics.setdefault(sequence, set()).add(doc % 4)
    assert len(parts) >= 24
    assert sum(map(len, topics.values())) <= 8  # at random nearly every sequence holds all four


def test_neighbours_rank_as_plain_bm25_over_every_term_ranks_them():
    rng = np.random.default_rng(5)
    docs = [np.minimum(rng.zipf(1.3, rng.integers(1, 400)), 900).astype("<u2") for _ in range(60)]
    mean = sum(map(len, docs)) / len(docs)
    for seed in (0, 7, 31):
        expected = {}
        for i, doc in enumerate(docs):
            for term in set(docs[seed].tolist()):
                tf, df = (doc == term).sum(), sum(term in d for d in docs)
                idf = math.log(1 + (len(docs) - df + 0.5) / (df + 0.5))
                norm = packing.K1 * (1 - packing.B + packing.B * len(doc) / mean)
                expected[i] = expected.get(i, 0) + idf * tf * (packing.K1 + 1) / (tf + norm)
        del expected[seed]
        shard = packing._Shard(docs)
        shard.take(seed)
        got = list(shard.related(docs[seed]))
        assert set(got) == {i for i, score in expected.items() if score > 0}
        scores = [expected[i] for i in got]
        assert all(a >= b - 1e-6 for a, b in zip(scores, scores[1:]))


def test_an_empty_table_gives_no_sequences(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert len(pack(spark, [], path, 64)) == 0


def test_piece_checksums_of_the_documents_table(spark, data_dir, tokenizer_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = packing.packed_documents(spark, base).toPandas()
    docs = spark.read.parquet(f"{base}/documents.parquet").toPandas().set_index("doc_id").text
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert set(got.doc_id) == set(docs.index)
    for doc_id, start, length, crc in got[["doc_id", "start", "length", "ids_crc32"]].values.tolist():
        if doc_id % 10 == 0:
            ids = plain.encode(docs[doc_id], add_special_tokens=False).ids + [1]
            assert zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes()) == crc
