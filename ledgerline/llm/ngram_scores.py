"""Log-probabilities of texts under a word model with deleted interpolation.

A word's probability mixes its relative frequency behind the word before it, its relative
frequency overall, and an even share for every word. How far to trust each depends on how often
the word before was seen, so each such range of counts has weights of its own. They are learned
by expectation-maximisation on texts that were deleted from the counts for that purpose; the
final counts include these texts again.

Counts of word pairs outgrow any machine, and so do the lists of who needs which. Documents are
therefore gathered into parts of bounded size. Each part asks once for every word and pair that
it holds. The asked ones are dealt by their hash to buckets, where the counts of all parts are
added up, and each part gets the sums back in the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerline.llm.hashed_terms import slices
from ledgerline.sources.storage import materialize, read_table, work_dir

# Bytes of text in a part (unless one text is longer), and of all texts for each bucket.
PART_BYTES = BUCKET_BYTES = 8 << 20
# What a text serves for. Parts hold texts of one role, and part % 3 is that role.
SCORED_ONLY, COUNTED, DELETED = 0, 1, 2
# One in so many of the texts to learn from is deleted to learn the weights.
DELETED_SHARE = 10
# Marks before and after a text's words; no word holds white space.
START, END = b" ", b"\n"
# Observations that a range's weights start with, shared out like the weights of all ranges.
PRIOR = 10.0
ROUNDS = 60
# The weights are learned from counts of cases, in which frequencies relative to an even share are
# told apart by quarters of a power of two. NEVER stands for a frequency of zero.
STEPS, NEVER = 4, -512


class _Codes(dict):
    """Even 64-bit codes of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word) & ~1
        return code


_START_CODE = _Codes()[START]


def _word_codes(text: str, codes: _Codes) -> np.ndarray:
    """Codes of a text's start, its words (A-Z in lower case) and its end."""
    words = chain.from_iterable(p.encode("utf-8", "replace").lower().split() for p in slices(text))
    if len(codes) > 1_000_000:
        codes.clear()
    return np.fromiter(map(codes.__getitem__, chain([START], words, [END])), np.uint64)


def _questions(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What to count in some texts: their codes one after another, then an odd code for each pair;
    and whether each of the former is a word or end, which is also the last of a pair."""
    words = np.concatenate(texts)
    is_word = words != _START_CODE
    last = np.flatnonzero(is_word)
    pairs = words[last - 1] * np.uint64(0x9E3779B97F4A7C15) + words[last]
    pairs ^= pairs >> np.uint64(32)
    pairs *= np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate([words, pairs ^ (pairs >> np.uint64(32)) | np.uint64(1)]), is_word


def _in_parts(docs: DataFrame) -> DataFrame:
    """`docs` (id, text, role) with their part in place of the role."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, np.zeros(3, np.int64)
        for batch in batches:
            role, size = batch["role"].to_numpy(), pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            part = np.empty(len(role), np.int64)
            for r in np.unique(role):
                before = held[r] + np.cumsum(size[role == r]) - size[role == r]
                part[role == r] = (first + before // PART_BYTES) * 3 + r
                held[r] += size[role == r].sum()
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], pa.array(part)], names=["id", "text", "part"])

    return docs.mapInArrow(run, StructType([docs.schema["id"], docs.schema["text"], StructField("part", LongType())]))


def _asked(stored: DataFrame, buckets: int) -> DataFrame:
    """(part, bucket, codes, times): the words and pairs of each part, in ascending order of their
    codes, which is also the order of their buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ask(part: int, texts: list[np.ndarray]) -> pa.RecordBatch:
            found, times = np.unique(_questions(texts)[0], return_counts=True)
            bucket = (found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            start = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
            spans = list(zip(start, [*start[1:], len(found)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(start), part)), pa.array(bucket[start].astype(np.int64)),
                 *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (found, times))],
                names=["part", "bucket", "codes", "times"])

        codes, open_ = _Codes(), {}
        for batch in batches:
            for part, text in zip(batch["part"].to_pylist(), batch["text"]):
                if open_.get(part % 3, (part,))[0] != part:
                    yield ask(*open_.pop(part % 3))
                open_.setdefault(part % 3, (part, []))[1].append(_word_codes(text.as_py(), codes))
        for last in open_.values():
            yield ask(*last)

    return stored.select("part", "text").mapInArrow(run, "part long, bucket long, codes binary, times binary")


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def _answered(rows: pa.Table) -> pa.Table:
    """For each part that asked a bucket, its counts over all texts to learn from, and its counts
    without the deleted ones. The first row also says how many words the bucket knows."""
    rows = rows.sort_by("part")
    codes = _numbers(rows["codes"], np.uint64)
    part = np.repeat(rows["part"].to_numpy(), [len(c) for c in codes])
    known, at = np.unique(np.concatenate(codes), return_inverse=True)
    times = np.concatenate(_numbers(rows["times"], np.int64))
    deleted = np.bincount(at, times * (part % 3 == DELETED), len(known)).astype(np.int64)
    kept = np.bincount(at, times * (part % 3 == COUNTED), len(known)).astype(np.int64)
    start = np.flatnonzero(np.diff(part, prepend=-1))
    mine = [np.unique(x) for x in np.split(at, start[1:])]  # a part may have asked in two pieces
    is_word = (known % 2 == 0) & (known != _START_CODE)
    sizes = {"words": (kept + deleted)[is_word].sum(), "kinds": (kept + deleted)[is_word].astype(bool).sum(),
             "kept_words": kept[is_word].sum(), "kept_kinds": kept[is_word].astype(bool).sum()}
    return pa.table({
        "part": part[start], "bucket": pa.array([rows["bucket"][0].as_py()] * len(start), pa.int64()),
        "counts": pa.array([(kept + deleted)[m].tobytes() for m in mine], pa.binary()),
        "kept_counts": pa.array([kept[m].tobytes() if p % 3 == DELETED else None
                                 for m, p in zip(mine, part[start])], pa.binary()),
        **{name: np.where(np.arange(len(start)) == 0, n, 0) for name, n in sizes.items()}})


def _shares(texts: pa.Table, answers: pa.Table, counts: str, words: int, kinds: int) -> tuple[np.ndarray, ...]:
    """For each word and end in a part's texts: the text's place, the word's count, the range of the
    count of the word before, and the frequency behind that word and overall, relative to an even
    share for all `kinds` of words and the unknown one."""
    codes = _Codes()
    questions, is_word = _questions([_word_codes(t.as_py(), codes) for t in texts["text"]])
    _, at = np.unique(questions, return_inverse=True)
    count = np.concatenate(_numbers(answers.sort_by("bucket")[counts], np.int64))[at]
    place = np.flatnonzero(is_word)
    single, before = count[place], count[place - 1]
    pair = count[len(is_word):] / np.maximum(before, 1) * (kinds + 1)
    return (np.cumsum(~is_word)[place] - 1, single, np.frexp(before.astype(float))[1], pair,
            single / max(words, 1) * (kinds + 1))


def fit_weights(ranges: np.ndarray, shares: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The weights of an even share, a word's own and its frequency behind another, for each range
    of counts, that make the given cases likeliest. `shares` has a row with the three for each."""
    def step(weights: np.ndarray) -> np.ndarray:
        mixed = shares * weights
        return times[:, None] * mixed / mixed.sum(1, keepdims=True)

    pooled = np.full(3, 1 / 3)
    for _ in range(ROUNDS):
        pooled = (step(pooled).sum(0) + PRIOR / 3) / (times.sum() + PRIOR)
    weights = np.tile(pooled, (65, 1))
    for _ in range(ROUNDS):
        taken = step(weights[ranges])
        total = np.stack([np.bincount(ranges, t, 65) for t in taken.T], 1)
        weights = (total + PRIOR * pooled) / (total.sum(1, keepdims=True) + PRIOR)
    weights[0, 2] = 0  # nothing follows a word never seen
    return weights / weights.sum(1, keepdims=True)


def _learned_weights(deleted: DataFrame, answers: DataFrame, words: int, kinds: int) -> np.ndarray:
    """The weights that suit the deleted texts. Only counts of alike cases reach the driver, of
    which there are at most some hundred thousand, however many texts there are."""

    def cases(texts: pa.Table, sums: pa.Table) -> pa.Table:
        _, _, ranges, *shares = _shares(texts, sums, "kept_counts", words, kinds)
        with np.errstate(divide="ignore"):
            pair, single = (np.maximum(np.rint(np.log2(s) * STEPS), NEVER).astype(np.int64) - NEVER for s in shares)
        case, times = np.unique(ranges.astype(np.int64) << 20 | pair << 10 | single, return_counts=True)
        return pa.table({"case": case, "times": times})

    found = deleted.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cases, "case long, times long")
    found = found.groupBy("case").agg(F.sum("times").alias("times")).orderBy("case").toArrow()
    case, times = found["case"].to_numpy(), found["times"].to_numpy()
    steps = np.stack([case >> 10 & 1023, case & 1023], 1) + NEVER
    pair, single = np.where(steps == NEVER, 0.0, 2.0 ** (steps / STEPS)).T
    return fit_weights(case >> 20, np.stack([np.ones(len(case)), single, pair], 1), times.astype(float))


def with_log_probability(docs: DataFrame, learns: str = "true", id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Scores all whole texts of `docs` by a model of those rows that the SQL condition `learns` picks.

    Returns a row for each of `docs`: `id_col`, n_tokens (words between white space, and one end),
    n_known (those that the learned texts hold), train_tokens (all tokens learned from), base_score
    (the text's log10 probability by word counts plus one) and score (by the model).

    A null text counts as empty; it has one token, its end. Repeated rows are counted and scored as
    often as they occur. With nothing to learn from, every word has an even share. An empty table
    gives no rows. Other columns are ignored."""
    path = work_dir(docs.sparkSession, "ngram-scores")
    role = F.when(~F.expr(f"coalesce({learns}, false)"), SCORED_ONLY).when(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(DELETED_SHARE)) == 0, DELETED).otherwise(COUNTED)
    stored = materialize(_in_parts(docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), role.alias("role"))), f"{path}/parts")
    size = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sums = "words long, kinds long, kept_words long, kept_kinds long"
    answers = materialize(_asked(stored, size // BUCKET_BYTES + 1).groupBy("bucket").applyInArrow(
        _answered, f"part long, bucket long, counts binary, kept_counts binary, {sums}"), f"{path}/answers")
    words, kinds, kept_words, kept_kinds = (x or 0 for x in answers.agg(
        *map(F.sum, ["words", "kinds", "kept_words", "kept_kinds"])).first())
    of_deleted = F.col("part") % 3 == DELETED
    weights = _learned_weights(stored.where(of_deleted), answers.where(of_deleted).select(
        "part", "bucket", "kept_counts"), kept_words, kept_kinds) if words else np.tile([1.0, 0.0, 0.0], (65, 1))

    def score(texts: pa.Table, sums: pa.Table) -> pa.Table:
        text, count, ranges, pair, single = _shares(texts, sums, "counts", words, kinds)
        even, own, behind = weights[ranges].T
        chance = np.log10((even + own * single + behind * pair) / (kinds + 1))
        n = len(texts)
        return pa.table({
            "id": texts["id"], "n_tokens": np.bincount(text, minlength=n),
            "n_known": np.bincount(text, count > 0, n).astype(np.int64),
            "base_score": np.bincount(text, np.log10((count + 1) / (words + kinds + 1)), n),
            "score": np.bincount(text, chance, n)})

    schema = StructType([stored.schema["id"], StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                         StructField("base_score", DoubleType()), StructField("score", DoubleType())])
    scored = stored.groupBy("part").cogroup(answers.select("part", "bucket", "counts").groupBy("part")).applyInArrow(
        score, schema)
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(words).cast("long").alias(
        "train_tokens"), "base_score", "score")


def document_log_probability(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is, by a model that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = with_log_probability(read_table(spark, base, "documents"), "crc32(string(doc_id)) % 7 <> 2")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
