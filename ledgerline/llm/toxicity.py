"""Toxicity scores by a factorization machine over hashed terms.

A score adds a weight for each telling term of the text and, for each pair of them, the
product of their learned factors. So an insult beside the mention of a group can count for
more than the two apart, which additive weights can't express. Terms are words and their
first letters, so that inflected and compound forms share what one of them teaches.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashed_terms import (
    BUCKETS,
    SAMPLE_ROWS,
    Presence,
    adam,
    hashed,
    labelled_sample,
    scored,
    sigmoid,
    slices,
    telling_buckets,
)
from ledgerline.sources.storage import read_table

FACTORS = 8
PENALTY = 2e-4
WORD = re.compile(r"\w+")
# Terms in this share of the texts, or of those without them, are also tried in pairs; a pair counts
# from this many squared standard errors on.
COMMON, LEAST_INTERACTION = 0.05, 40.0


def terms(text: str) -> set[int]:
    words: set[str] = set()
    for part in slices(text):
        words.update(WORD.findall(part.lower()))
    return hashed(words | {w[:4] for w in words} | {w[:5] for w in words})


def interacting_buckets(buckets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Common buckets that tell something in a pair, even if nothing alone: where the share of toxic
    texts with both isn't what the shares with either one add up to."""
    n = len(buckets)
    count = np.bincount(np.concatenate([*buckets, np.empty(0, np.int32)]), minlength=BUCKETS)
    common = np.flatnonzero((count >= COMMON * n) & (count <= (1 - COMMON) * n) & (count > 0))
    column = np.full(BUCKETS, -1)
    column[common] = np.arange(len(common))
    x = np.zeros((n, len(common)), np.float32)
    for row, found in zip(x, buckets):
        row[column[found][column[found] >= 0]] = 1
    y = toxic.astype(np.float32)
    has, bad = x.sum(0), y @ x
    best = np.zeros(len(common))
    for start in range(0, len(common), 256):
        part = slice(start, start + 256)
        both, both_bad = x[:, part].T @ x, (x[:, part] * y[:, None]).T @ x
        one, one_bad = has[part, None], bad[part, None]
        cells = [(both, both_bad, 1), (one - both, one_bad - both_bad, -1), (has - both, bad - both_bad, -1),
                 (n - one - has + both, y.sum() - one_bad - bad + both_bad, 1)]
        excess = spread = 0.0
        for size, ill, sign in cells:
            share = (ill + 0.5) / (size + 1)
            excess, spread = excess + sign * share, spread + share * (1 - share) / (size + 1)
        best[part] = (excess**2 / spread).max(1, initial=0)
    return common[best >= LEAST_INTERACTION]


def fit(buckets: list[np.ndarray], toxic: np.ndarray) -> Callable[[str], tuple[float]]:
    """Learns from each text's term buckets and label; returns the score of a text."""
    weighed = np.union1d(telling_buckets(buckets, toxic), interacting_buckets(buckets, toxic))
    x, y = Presence(buckets, weighed), toxic.astype(np.float32)
    n = max(1, len(y))

    def gradient(p: dict) -> dict:
        each = x.per_text(p["factors"])
        alone = x.per_text(p["weights"] - (p["factors"] ** 2).sum(1) / 2)
        error = (sigmoid(p["bias"] + alone + (each**2).sum(1) / 2) - y) / n
        total = x.per_bucket(error)
        return {
            "bias": error.sum(),
            "weights": total + PENALTY * p["weights"],
            "factors": x.per_bucket(error[:, None] * each) - total[:, None] * p["factors"] + PENALTY * p["factors"],
        }

    start = {"bias": np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)), "weights": np.zeros(len(weighed)),
             "factors": np.random.default_rng(1).normal(0, 0.05, (len(weighed), FACTORS))}
    model = adam(start, gradient)
    place = {int(b): i for i, b in enumerate(weighed)}

    def score(text: str) -> tuple[float]:
        at = [place[b] for b in place.keys() & terms(text)]
        v = model["factors"][sorted(at)]
        pairs = (v.sum(0) ** 2 - (v**2).sum(0)).sum() / 2
        return (float(sigmoid(model["bias"] + model["weights"][sorted(at)].sum() + pairs)),)

    return score


def with_toxicity(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None,
                  id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`docs` with score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on).

    The model is fitted on at most `sample_rows` rows of `labels` (`id_col`, toxic 0/1) whose
    texts are in `known`, by default `docs`. It sees texts only. A null text scores as an empty
    one, which gets the score of a text without telling terms. Repeated rows score alike. With
    no labels, or only one kind, all texts get one score. Columns of `docs` named score or
    predicted are replaced."""
    buckets, toxic = labelled_sample(docs if known is None else known, labels, "toxic", terms,
                                     id_col, text_col, sample_rows)
    return scored(docs, fit(buckets, toxic), ["score"], text_col).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: str) -> Column:
    """A fifth of all ids, by checksum, kept from training to measure the result on."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, from labels outside the held-out fifth."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out("doc_id"))
    return with_toxicity(docs, labels).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
