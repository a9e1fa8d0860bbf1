"""Hashed features of whole texts, and the labelled sample that text classifiers learn from.

A text's terms are hashed to a fixed number of buckets. A classifier weighs only the buckets
that its sample associates with the labels, so the many other words of a long text add no
noise to its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

BUCKETS = 1 << 18
# Labelled rows that a model is fitted on at most: those with the smallest hash of their id.
SAMPLE_ROWS = 8_000
# The chi-square statistic from which on a bucket is weighed.
LEAST_CHI_SQUARE = 12.0
# Characters handled at a time, so that a very long text needs little memory.
SLICE_CHARS = 4_000_000


def slices(text: str) -> Iterator[str]:
    """Cuts a long text at spaces."""
    start = 0
    while len(text) - start > SLICE_CHARS and (cut := text.find(" ", start + SLICE_CHARS)) > 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


def hashed(terms: Iterable[str]) -> set[int]:
    return {crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms}


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: str,
                    terms: Callable[[str], set[int]], id_col: str, text_col: str,
                    rows: int = SAMPLE_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Term buckets and grades of at most `rows` labelled documents.

    `labels` has `id_col` and an integer expression `grade`; rows with a null in either take no
    part, and a repeated id counts once, with its largest grade."""
    graded = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.expr(grade)).alias("grade"))
    chosen = graded.dropna().orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(terms(t.as_py()), np.int32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["grade"], pa.array(found, pa.binary())],
                names=["id", "grade", "buckets"])

    # The chosen ids are few by their limit.
    matched = texts.join(F.broadcast(chosen), "id").select("id", F.col("grade").cast("int"), "text")
    schema = StructType([*matched.schema.fields[:2], StructField("buckets", BinaryType())])
    each = matched.mapInArrow(features, schema).groupBy("id")  # an id may have several texts
    found = each.agg(F.min("grade").alias("grade"), F.min("buckets").alias("buckets")).toArrow()
    found = found.sort_by("id")
    buckets = [np.frombuffer(x.as_py(), np.int32) for x in found["buckets"]]
    return buckets, found["grade"].to_numpy()


def telling_buckets(buckets: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """The buckets whose presence depends on whether the grade reaches some level, by their
    chi-square statistic."""
    n, best = len(grades), np.zeros(BUCKETS)
    count = np.bincount(np.concatenate([*buckets, np.empty(0, np.int32)]), minlength=BUCKETS)
    for level in np.unique(grades)[1:]:
        above = grades >= level
        both = np.bincount(np.concatenate([b for b, a in zip(buckets, above) if a]),
                           minlength=BUCKETS)
        m = int(above.sum())
        spread = count * (n - count) * float(m * (n - m))
        chi = np.divide(n * (both * float(n) - count * float(m)) ** 2, spread,
                        out=np.zeros(BUCKETS), where=spread > 0)
        best = np.maximum(best, chi)
    return np.flatnonzero(best >= LEAST_CHI_SQUARE)


class Presence:
    """Which of the weighed buckets each text has, kept as a list, so that memory grows with what
    texts have and not with what there is. Every text also has a bucket of no weight, and every
    bucket a text of no weight, so that no sum is empty."""

    def __init__(self, buckets: list[np.ndarray], weighed: np.ndarray):
        column = np.full(BUCKETS, -1)
        column[weighed] = np.arange(len(weighed))
        found = [at[at >= 0] for at in (column[b] for b in buckets)]
        at = np.concatenate([*found, np.empty(0, int)])
        text = np.repeat(np.arange(len(found)), [len(f) for f in found])
        self._buckets, self._of_text = self._grouped(text, at, len(found), len(weighed))
        self._texts, self._of_bucket = self._grouped(at, text, len(weighed), len(found))

    @staticmethod
    def _grouped(group: np.ndarray, member: np.ndarray, groups: int, nobody: int) -> tuple[np.ndarray, np.ndarray]:
        """Members by group, each group ending with `nobody`, and where each group starts."""
        order = np.argsort(np.concatenate([group, np.arange(groups)]), kind="stable")
        start = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=groups) + 1)[:-1]])
        return np.concatenate([member, np.full(groups, nobody)])[order], start[:groups]

    @staticmethod
    def _sums(values: np.ndarray, members: np.ndarray, start: np.ndarray) -> np.ndarray:
        if not len(start):
            return np.zeros((0, *values.shape[1:]), values.dtype)
        return np.add.reduceat(np.concatenate([values, np.zeros_like(values[:1], shape=(1, *values.shape[1:]))])[members], start)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of the values (one or a row for each bucket) of what it has."""
        return self._sums(values, self._buckets, self._of_text)

    def per_bucket(self, values: np.ndarray) -> np.ndarray:
        """For each bucket, the sum of the values of the texts that have it."""
        return self._sums(values, self._texts, self._of_bucket)


def adam(params: dict[str, np.ndarray], gradient: Callable[[dict], dict], steps: int = 300,
         rate: float = 0.05) -> dict[str, np.ndarray]:
    """Minimises by Adam's rule with full-batch gradients."""
    params = {k: np.asarray(v, np.float32) for k, v in params.items()}
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    for t in range(1, steps + 1):
        for k, g in gradient(params).items():
            mean[k] = mean[k] + 0.1 * (g - mean[k])
            square[k] = square[k] + 0.001 * (g * g - square[k])
            step = mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
            params[k] = (params[k] - rate * step).astype(np.float32)
    return params


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def scored(docs: DataFrame, score: Callable[[str], tuple], columns: list[str],
           text_col: str) -> DataFrame:
    """`docs` with the numbers that `score` gives for each whole text, as double `columns`; a
    null text counts as empty. They replace columns of `docs` with the same names."""
    new = StructType([StructField(c, DoubleType()) for c in columns])
    own = docs.drop(*new.names)
    place = own.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(score(t.as_py() or "") for t in batch.column(place)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(map(float, c), pa.float64()) for c in found)],
                names=[*batch.schema.names, *new.names])

    return own.mapInArrow(run, StructType([*own.schema, *new]))
