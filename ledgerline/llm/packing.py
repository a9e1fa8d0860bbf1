"""Packs documents into training sequences of related text.

Every document is tokenised once and stored. The stored documents are range-partitioned by
a lexical signature, so that documents with shared vocabulary tend to meet, and no group of
copies or popular word can overload a partition. Each partition is read as a series of
shards. A shard has a BM25 inverted index over token ids. A sequence starts with the rest
of the document that the last one had to cut (else with the next unused document), asks the
index for the unused documents most related to it, and takes them until it is full.

All sequences are exactly `window` tokens long, but for the end of a partition: what is left
there is cut at powers of two, so it needs no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm.tokens import tokenizer
from ledgerline.sources.storage import materialize, read_table, work_dir

WINDOW = 2048
END_OF_DOCUMENT = 1
# Tokens in one shard's index, and stored bytes of tokens in one partition.
SHARD_TOKENS = 4_000_000
PARTITION_BYTES = 24 << 20
# BM25: saturation of term frequency, and length normalisation.
K1, B = 1.2, 0.75
# Terms in over one of this many documents have a weight stored for every document.
COMMON = 8


def tokenized(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """id, token_ids (little-endian, ending with END_OF_DOCUMENT), signature: the token of the
    document that comes first in a fixed shuffled order of the vocabulary. Documents share it
    as often as their vocabularies overlap."""
    ids = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_path)
        order = np.random.default_rng(7).permutation(1 << 16)
        for batch in batches:
            tokens, signature = [], []
            for text in batch.column(1):
                found = np.append(bpe.encode(text.as_py()), bpe.dtype.type(END_OF_DOCUMENT))
                tokens.append(found.tobytes())
                signature.append(int(order[found & 0xFFFF].min()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.binary()), pa.array(signature, pa.int64())],
                names=["id", "token_ids", "signature"])

    schema = StructType([ids.schema["id"], StructField("token_ids", BinaryType()),
                         StructField("signature", LongType())])
    return ids.mapInArrow(encode, schema)


class _Shard:
    """Documents and the BM25 postings of their token ids."""

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        self.unused = np.ones(n)
        self._next = 0
        lengths = np.array([len(d) for d in docs])
        # One sort brings each term's postings together, each document's repeats side by side.
        pairs = np.concatenate(docs).astype(np.int64) << 32
        pairs |= np.repeat(np.arange(n), lengths)
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        tf = np.diff(first, append=len(pairs)).astype(np.float32)
        self._doc = (pairs[first] & 0xFFFFFFFF).astype(np.int32)
        term = pairs[first] >> 32
        start = np.flatnonzero(np.diff(term, prepend=-1))
        self._end = np.append(start[1:], len(term))
        self._start, self._term = start, term[start]
        df = self._end - start
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self._weight = tf * (K1 + 1) / (tf + norm[self._doc])
        self._weight *= np.repeat(np.log1p((n - df + 0.5) / (df + 0.5)), df)
        # Whole rows of weights add up faster than long lists of postings.
        common = df * COMMON > n
        self._row = np.where(common, np.cumsum(common) - 1, -1)
        self._rows = np.zeros((common.sum(), n), np.float32)
        row = np.repeat(self._row, df)
        self._rows[row[row >= 0], self._doc[row >= 0]] = self._weight[row >= 0]

    def take(self, i: int) -> int:
        self.unused[i] = 0
        return i

    def next_unused(self) -> int | None:
        """The first document in order that no sequence holds yet."""
        while self._next < len(self.unused) and not self.unused[self._next]:
            self._next += 1
        return self.take(self._next) if self._next < len(self.unused) else None

    def related(self, query: np.ndarray) -> Iterator[int]:
        """Unused documents by falling BM25 score over all distinct terms of the query, ties in
        order, as long as they share a term."""
        terms = np.unique(query)
        at = np.searchsorted(self._term, terms)
        at = at[self._term[np.minimum(at, len(self._term) - 1)] == terms]
        rows = self._row[at]
        score = self._rows[rows[rows >= 0]].sum(0)
        if spans := [slice(self._start[i], self._end[i]) for i in at[rows < 0]]:
            score += np.bincount(np.concatenate([self._doc[s] for s in spans]),
                                 np.concatenate([self._weight[s] for s in spans]), len(score))
        score *= self.unused
        while score[best := int(score.argmax())] > 0:
            score[best] = 0
            yield self.take(best)


class _Packer:
    """Fills sequences one after another. A part is (id, tokens, start, end) of a document; a
    full sequence comes out as its parts with sequence id and offset."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[tuple] = []
        self._filled = 0

    def add(self, doc_id, tokens: np.ndarray, start: int, end: int) -> Iterator[tuple]:
        """Appends a part, over as many sequences as it needs."""
        while start < end:
            cut = min(end, start + self.window - self._filled)
            self.open.append((doc_id, tokens, start, cut))
            self._filled += cut - start
            start = cut
            if self._filled == self.window:
                offset = 0
                for part in self.open:
                    yield *part, self.sequence, offset
                    offset += part[3] - part[2]
                self.open, self._filled = [], 0
                self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        """Cuts the open sequence at powers of two, the largest first."""
        parts, left = self.open, self._filled
        self.open, self._filled = [], 0
        for doc_id, tokens, start, end in parts:
            while start < end:
                self.window = 1 << left.bit_length() - 1
                cut = min(end, start + self.window - self._filled)
                full = self._filled + cut - start == self.window
                yield from self.add(doc_id, tokens, start, cut)
                left -= self.window * full
                start = cut


def _pack_shard(ids: list, docs: list[np.ndarray], packer: _Packer) -> Iterator[tuple]:
    shard = _Shard(docs)

    def ask(doc: np.ndarray, end: int) -> Iterator[int]:
        return shard.related(doc[max(0, end - packer.window):end])

    neighbours = ask(*packer.open[-1][1::2]) if packer.open else iter(())
    while True:
        i, sequence = next(neighbours, None), packer.sequence
        seed = i is None
        if seed and (i := shard.next_unused()) is None:
            return
        yield from packer.add(ids[i], docs[i], 0, len(docs[i]))
        if seed or packer.sequence != sequence:  # a new sequence continues this document
            neighbours = ask(docs[i], len(docs[i]))


def packed(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Packs all rows of `docs` into sequences of at most `window` tokens (a power of two).

    Returns one row per piece of a document: `id_col`, start (the document's tokens before
    it), length, token_ids (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset in the sequence. Each token, END_OF_DOCUMENT included, lies in one piece.

    A null or empty text is one END_OF_DOCUMENT. Repeated rows are packed as often as they
    occur. An empty table gives no rows. Other columns of `docs` are ignored."""
    if window < 1 or window & (window - 1):
        raise ValueError(f"window must be a power of two, not {window}")
    spark = docs.sparkSession
    stored = materialize(tokenized(docs, tokenizer_path, id_col, text_col),
                         work_dir(spark, "packing"))
    size = stored.agg(F.sum(F.octet_length("token_ids"))).first()[0] or 0
    placed = stored.repartitionByRange(
        int(size // PARTITION_BYTES) + 1, "signature", "id", F.xxhash64("token_ids")
    ).sortWithinPartitions("signature", "id", F.xxhash64("token_ids"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = tokenizer(tokenizer_path).dtype
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        ids: list = []
        tokens: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(np.frombuffer(found.as_py(), dtype))
                size += len(tokens[-1])
                if size >= SHARD_TOKENS:
                    yield from _batches(_pack_shard(ids, tokens, packer), batch.schema.field(0).type)
                    ids, tokens, size = [], [], 0
        if tokens:
            yield from _batches(_pack_shard(ids, tokens, packer), batch.schema.field(0).type)
            yield from _batches(packer.finish(), batch.schema.field(0).type)

    long = [StructField(c, LongType()) for c in
            ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([stored.schema["id"], *long[:2], StructField("token_ids", BinaryType()),
                         *long[2:]])
    return placed.select("id", "token_ids").mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def _batches(parts: Iterator[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    fields = {"id": id_type, "start": pa.int64(), "length": pa.int64(), "token_ids": pa.binary(),
              "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
    while some := list(islice(parts, 2000)):
        rows = [(doc_id, start, end - start, tokens[start:end].astype("<u4").tobytes(),
                 len(tokens), sequence, offset)
                for doc_id, tokens, start, end, sequence, offset in some]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], names=list(fields))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each token of `documents` lies in the packed training sequences, with a checksum
    of every piece instead of its tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(read_table(spark, base, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
