"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents with equal fingerprints are one candidate from the start. Two fingerprints that
differ in at most `bits` places agree on all but `bits` of any blocks they are cut into, so
they meet under at least one choice of blocks. Where they meet, each has its Hamming
distances to a table of reference fingerprints. By the triangle inequality a pair can only
be linked if no distance differs by more than `bits`; the pairs that remain are compared bit
by bit. A task hands on a tree of links for each component it sees, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from operator import getitem

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.components import components
from ledgerline.llm.hashed_terms import slices
from ledgerline.sources.storage import materialize, read_table, work_dir

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42
PIVOTS = np.random.default_rng(3).integers(0, 1 << 64, 12, np.uint64)
# Expected chance meetings of a fingerprint under one choice of blocks.
CHANCE_MEETINGS = 32
# Fingerprints that a task compares at a time, unless more share one choice of blocks.
ROWS_AT_ONCE = 400_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's word shingles,
    repeats included. ASCII capitals count as small letters. No words give 0."""
    ones, n, tail = np.zeros(64, np.int64), 0, []
    for part in slices(text):
        found = tail + part.encode("utf-8", "replace").lower().split()
        if len(found) >= words:
            ends = np.cumsum([len(w) + 1 for w in found]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])[:len(found) - words + 1]
            shingles = map(getitem, repeat(b" ".join(found)),
                           map(slice, starts.tolist(), ends[words - 1:].tolist()))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(0, dtype=np.int64)
            n += len(hashes)
        tail = found[-(words - 1):] if words > 1 else []
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """id and fingerprint (64 bits as a long) of each whole text; a null text counts as empty."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["id", "fingerprint"])

    return texts.mapInArrow(run, StructType([texts.schema["id"], StructField("fingerprint", LongType())]))


def block_masks(n: int, bits: int = MOST_BITS) -> list[int]:
    """Masks of 64 bits, one of which covers only equal bits of any pair with at most `bits`
    differences. More fingerprints get more and wider masks."""
    for blocks in range(bits + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        whole = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
        masks = [sum(c) for c in combinations(whole, blocks - bits)]
        if n <= CHANCE_MEETINGS << min(m.bit_count() for m in masks) or len(masks) > 300:
            return masks
    return [(1 << 64) - 1]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links (a, b)."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    return root


def _linked(key: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints with equal keys and at most `bits` differences."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    root, found, held = np.arange(len(key)), [], 0
    at, shift = np.arange(len(key)), 0
    while len(at):
        # Compares each with the one `shift` places on, while key and first distance allow it.
        shift += 1
        at = at[at + shift < len(key)]
        at = at[(key[at + shift] == key[at]) & (table[at + shift, 0] - table[at, 0] <= bits)]
        pairs = at
        for pivot in range(1, len(PIVOTS)):
            pairs = pairs[np.abs(table[pairs + shift, pivot] - table[pairs, pivot]) <= bits]
        pairs = pairs[np.bitwise_count(prints[pairs + shift] ^ prints[pairs]) <= bits]
        found.append((pairs, pairs + shift))
        held += len(pairs)
        if held > 1_000_000 or not len(at):
            found.append((np.arange(len(key)), root))
            root = _roots(len(key), *map(np.concatenate, zip(*found)))
            found, held = [], 0
    other = np.flatnonzero(root != np.arange(len(key)))
    return prints[other], prints[root[other]]


def links(distinct: DataFrame, n: int, bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between fingerprints of the column fingerprint, each listed once, that
    join everything within `bits` differences."""
    masks = F.explode(F.array(*[F.lit(m - (m >> 63 << 64)) for m in block_masks(n, bits)]))
    keyed = distinct.select("fingerprint", masks.alias("mask")).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def batch(upto: int) -> pa.RecordBatch:
            a, b = _linked(key[:upto], prints[:upto], bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              names=["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for more in batches:
            waiting.append(more)
            if sum(map(len, waiting)) < ROWS_AT_ONCE:
                continue
            key, prints = _joined(key, prints, waiting)
            waiting = []
            if upto := int(np.searchsorted(key, key[-1])):  # the last key may go on
                yield batch(upto)
                key, prints = key[upto:], prints[upto:]
        key, prints = _joined(key, prints, waiting)
        if len(key):
            yield batch(len(key))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _joined(key: np.ndarray, prints: np.ndarray, more: list[pa.RecordBatch]):
    return (np.concatenate([key, *(b.column(0).to_numpy() for b in more)]),
            np.concatenate([prints, *(b.column(1).to_numpy().view(np.uint64) for b in more)]))


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents that chains of at most `bits` differing fingerprint bits connect.

    Returns for each row of `docs`: `id_col`, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id of its group. Texts without words, null ones too, have the
    fingerprint 0 and are linked like any others. Repeated rows fall into one group. An empty
    table gives no rows. Rows with a null id are grouped, but give no group its id while it has
    another."""
    spark = docs.sparkSession
    path = work_dir(spark, "simhash")
    marked = materialize(fingerprints(docs, id_col, text_col, words), f"{path}/fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), f"{path}/distinct")
    joined = components(links(distinct, distinct.count(), bits))
    # Fingerprints without links are their own root.
    rooted = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(read_table(spark, base, "documents"))
