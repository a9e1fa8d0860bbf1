"""Turns a table of raw documents into packed training sequences.

Five stages, each over all rows that the one before kept: drop toxic documents, drop poor
ones, keep one of each group of exact copies, keep one of each group of near copies, pack the
rest. `run` writes each stage's rows to the shared folder before the next one reads them, so
a lost executor never costs more than part of one stage.

In every stage null texts count as empty ones, repeated rows are judged one by one, and an empty
table stays empty. Both classifiers judge equal texts alike. Of equal texts, and of each group of
near copies, one row stays: the longest, then the one with the smallest number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, packing, quality_grades, simhash, toxicity
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.sources.storage import materialize, read_table, work_dir


def _set_aside(docs: DataFrame) -> dict[str, str]:
    """Other names for the columns that a stage only carries, so that none can clash with its own."""
    return {c: f"{c} (carried {i})" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    names = _set_aside(docs)
    return rows.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, learned from `labels`, does not find toxic."""
    scored = toxicity.with_toxicity(docs.withColumnsRenamed(_set_aside(docs)), read_table(spark, base, "labels"))
    return _restored(scored.where("predicted = 0"), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that probably reach the first grade above poor. All rated `documents` teach what the
    grades are, also those that an earlier stage dropped."""
    graded = quality_grades.with_quality(
        docs.withColumnsRenamed(_set_aside(docs)), read_table(spark, base, "labels"),
        known=read_table(spark, base, "documents"))
    return _restored(graded.where("selected"), docs)


def _without(docs: DataFrame, surplus, name: str) -> DataFrame:
    """`docs` without the rows that `surplus` lists. Rows get a number first, so that repeated
    rows and missing ids are told apart too."""
    path = work_dir(docs.sparkSession, name)
    numbered = materialize(docs.withColumnsRenamed(_set_aside(docs)).withColumn(
        "row", F.monotonically_increasing_id()), f"{path}/numbered")
    dropped = materialize(surplus(numbered), f"{path}/dropped")
    return _restored(numbered.join(bounded_broadcast(dropped), "row", "left_anti"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _without(docs, lambda rows: exact_dedup.exact_copies(rows, id_col="row").where(
        "NOT kept").select("row"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, lambda rows: simhash.near_copies(rows, id_col="row").where(
        "row <> component_id").select("row"), "near-copies")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to `documents`; returns the packed pieces."""
    rows, path = read_table(spark, base, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        rows = materialize(stage(spark, rows, base), f"{path}/{i}")
    return rows
