"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by rounds of assigning every part to its nearest entry and moving each
entry to the mean of its parts. The nearest entry is found by Orchard's search. Every entry has
a list of the others by distance. A search reads the list of the nearest entry found so far and
jumps to the list of any nearer one. It skips entries that it has visited, and ends where the
list's distances exceed twice the distance to the entry at hand: by the triangle inequality
nothing behind can be nearer.

All arithmetic is on whole numbers, so results are the same however rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.operators.joins import bounded_broadcast
from ledgerline.sources.storage import materialize, read_table, work_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Neighbours that a search reads from a list at a time, and searches made side by side.
STRIDE, ROWS_AT_ONCE = 16, 4096
# Scaled components below this keep four times a squared distance within 64 bits.
LARGEST = 1 << 26


class Codebook:
    """Entries of one part (a row each) with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        order = np.argsort(apart, axis=1, kind="stable")
        # Lists end with entries that are too far for any search.
        filler = ((0, 0), (0, STRIDE))
        self._order = np.pad(order, filler)
        self._apart = np.pad(np.take_along_axis(apart, order, 1), filler, constant_values=np.iinfo(np.int64).max)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry, ties to the lower one, and the squared distance to it."""
        found = [self._search(rows[i:i + ROWS_AT_ONCE]) for i in range(0, len(rows), ROWS_AT_ONCE)]
        return tuple(np.concatenate([f[i] for f in found] or [np.empty(0, int)]) for i in range(2))

    def _search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Also returns which entries each row was compared with."""
        at, place, live = (np.zeros(len(rows), int), np.zeros(len(rows), int), np.arange(len(rows)))
        far = ((rows - self.entries[0]) ** 2).sum(1)
        visited = np.zeros((len(rows), len(self.entries)), bool)
        visited[:, 0] = True
        while len(live):
            read = at[live, None], place[live, None] + np.arange(STRIDE)
            others = self._order[read]
            row, column = np.nonzero((self._apart[read] <= 4 * far[live, None]) & ~visited[live[:, None], others])
            entry = others[row, column]
            visited[live[row], entry] = True
            fresh = np.full(others.shape, np.iinfo(np.int64).max)
            fresh[row, column] = ((rows[live[row]] - self.entries[entry]) ** 2).sum(1)
            best = fresh.min(1)
            lowest = np.where(fresh == best[:, None], others, len(self.entries)).min(1)
            nearer = (best < far[live]) | ((best == far[live]) & (lowest < at[live]))
            place[live] += STRIDE
            jumps = live[nearer]
            at[jumps], far[jumps], place[jumps] = lowest[nearer], best[nearer], 0
            going = place[live] < len(self.entries)
            live = live[going]
            live = live[self._apart[at[live], place[live]] <= 4 * far[live]]
        return at, far, visited


def scaled(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """`vectors` with whole components, floor(SCALE * x), without rows whose vector is null or holds
    a null, NaN or infinite component."""
    v = F.col(vector_col)
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(whole).withColumn(
        vector_col, F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """Rows, parts and components of a batch's vectors."""
    sizes = np.unique(np.diff(column.offsets.to_numpy()))
    if len(sizes) > 1 or (len(sizes) and sizes[0] % parts):
        raise ValueError(f"all vectors must have one length that {parts} divides, not {sizes.tolist()}")
    flat = column.flatten().to_numpy()
    if len(flat) and np.abs(flat).max() >= LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE}")
    return flat.reshape(len(column), parts, -1)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
          id_col: str = "vec_id", vector_col: str = "embedding") -> list[np.ndarray]:
    """One codebook for each part of the scaled `vectors`, which are read once a round.

    A codebook starts as the parts of the `entries` smallest ids (at most 256), fewer if there are
    fewer rows. A round replaces each entry by the floor of the mean of its parts; entries without
    any stay. Only sums for each entry reach the driver."""
    first = vectors.select(vector_col).orderBy(id_col, vector_col).limit(entries).toArrow()[vector_col]
    if not len(first):
        return []
    books = list(_cut(first.combine_chunks(), parts).swapaxes(0, 1))
    width = books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [Codebook(b) for b in books]
        total = np.zeros((parts, len(first), width + 1), np.int64)  # the last one counts rows
        for batch in batches:
            rows = _cut(batch.column(0), parts)
            for part, book in enumerate(lists):
                entry, _ = book.nearest(rows[:, part])
                np.add.at(total[part], entry, np.pad(rows[:, part], ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(total[:, :, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
            names=["part", "entry", "total"])

    for _ in range(rounds):
        totals = vectors.select(vector_col).mapInArrow(sums, "part long, entry long, total array<long>").groupBy(
            "part", "entry").agg(*[F.sum(F.col("total")[i]).alias(f"total{i}") for i in range(width + 1)])
        found = totals.toArrow()
        part, entry, *total = (c.to_numpy() for c in found.columns)
        moved = np.array(books)
        moved[part, entry] = np.stack(total[:-1], 1) // total[-1][:, None] if width else 0
        books = list(moved)
    return books


def encoded(vectors: DataFrame, books: list[np.ndarray], vector_col: str = "embedding") -> DataFrame:
    """The scaled `vectors` with code (a byte for each part) and error (the squared distance to what
    the code stands for) in place of `vector_col`. Columns with these names are replaced."""
    own = vectors.drop("code", "error")
    place = own.columns.index(vector_col)
    kept = [f for f in own.schema if f.name != vector_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [Codebook(b) for b in books]
        for batch in batches:
            rows = _cut(batch.column(place), len(lists))
            entry, far = zip(*(book.nearest(rows[:, part]) for part, book in enumerate(lists)))
            codes = np.stack(entry, 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != place),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(far))],
                names=[*(f.name for f in kept), "code", "error"])

    return own.mapInArrow(run, StructType([*kept, StructField("code", BinaryType()), StructField("error", LongType())]))


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
               id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Learns codebooks from all of `vectors` and returns its rows with code and error (see
    `encoded`), and the codebooks.

    Vectors that are null or hold null, NaN or infinite components are left out; all others must
    have one length that `parts` divides. Equal vectors get equal codes. Repeated rows count as
    often as they occur. An empty table gives no rows and no codebooks."""
    stored = materialize(scaled(vectors, vector_col), work_dir(vectors.sparkSession, "vector-codes"))
    books = learn(stored, parts, entries, rounds, id_col, vector_col)
    return encoded(stored, books, vector_col), books


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, with how much the codes lose in all for each label, and a
    checksum of the codebooks that they refer to."""
    codes, books = compressed(read_table(spark, base, "embeddings").select("vec_id", "embedding", "label"))
    codes = materialize(codes, work_dir(spark, "embedding-codes"))
    lost = bounded_broadcast(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return codes.join(lost, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
