"""Graded text quality by ordinal regression with cumulative links.

One weighted sum of hashed text features places a text on a scale, and learned, ordered
thresholds cut the scale into grades: P(grade >= k) = sigmoid(position - threshold k). All
grades share the weights, so each rating teaches about all of them. The result is an expected
grade, and for selection the probability of reaching a given grade.

A feature is what the text holds, and how much of it: words, the shapes of its words
("Aa,", "A!", "|"), and words that repeat the one before, each with the power of two that its
share of all words comes to. So a table, shouting or a stutter differs from prose in any
language.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashed_terms import (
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
from ledgerline.llm.toxicity import held_out
from ledgerline.sources.storage import read_table

PENALTY = 1e-3
# An editor's three grades from two yes-or-no labels: 0 poor text, 1 good text that is
# offensive, 2 good text without offence.
GRADE = "quality + quality * (1 - toxic)"
REPEATED_SIGN = re.compile(r"(.)\1+", re.DOTALL)


class _Classes(dict):
    """A character's class, for str.translate: A upper case, a other letters, 0 digits."""

    def __missing__(self, code: int) -> str:
        kind = unicodedata.category(chr(code))
        self[code] = "A" if kind == "Lu" else "a" if kind[0] in "LM" else "0" if kind[0] == "N" else chr(code)
        return self[code]


_CLASSES = _Classes()


@lru_cache(maxsize=100_000)
def _shape(classes: str) -> str:
    """Runs of one class count once."""
    return REPEATED_SIGN.sub(r"\1", classes)


def features(text: str) -> set[int]:
    words: Counter = Counter()
    shapes: Counter = Counter()
    for part in slices(text):
        found = part.split()
        words.update(found)
        shapes[" repeats"] += sum(map(eq, found, found[1:]))
        for classes, n in Counter(part.translate(_CLASSES).split()).items():
            shapes["shape " + _shape(classes)] += n
    total = max(1, words.total())
    level = [(total // n).bit_length() for n in range(1, 65)]
    return hashed(
        [f"{word}\t{level[n - 1] if n < 65 else (total // n).bit_length()}" for word, n in words.items()]
        + [f"{shape}\t{(total // n).bit_length()}" for shape, n in shapes.items() if n]
        + [f" words\t{total.bit_length()}"])


def fit(buckets: list[np.ndarray], grades: np.ndarray) -> Callable[[str], list[float]]:
    """Learns from each text's feature buckets and grade; returns the function that gives a
    text's probabilities of reaching grade 1, 2 and so on up to the largest grade seen."""
    weighed = telling_buckets(buckets, grades)
    x = Presence(buckets, weighed)
    n, top = max(1, len(grades)), int(grades.max(initial=0))
    reached = grades[:, None] >= np.arange(1, top + 1)

    def thresholds(p: dict) -> np.ndarray:
        return p["first"] + np.concatenate([[0], np.cumsum(np.exp(p["gaps"]))])[:top]

    def gradient(p: dict) -> dict:
        # P(grade = g) = F(g) - F(g + 1), F(0) = 1, F(top + 1) = 0; the derivative of its log.
        f = sigmoid(x.per_text(p["weights"])[:, None] - thresholds(p))
        edge = np.hstack([np.ones((len(f), 1)), f, np.zeros((len(f), 1))])
        slope = edge * (1 - edge)
        row = np.arange(len(f))
        mass = np.maximum(edge[row, grades] - edge[row, grades + 1], 1e-9)
        place = np.zeros_like(edge)
        place[row, grades] -= slope[row, grades] / mass
        place[row, grades + 1] += slope[row, grades + 1] / mass
        at = place[:, 1:-1] / n  # with respect to position - threshold
        after = -at.sum(0)[::-1].cumsum()[::-1]
        return {"weights": x.per_bucket(at.sum(1)) + PENALTY * p["weights"], "first": after[:1].sum(),
                "gaps": after[1:] * np.exp(p["gaps"])}

    share = np.clip(reached.mean(0) if len(grades) else np.zeros(top), 1e-3, 1 - 1e-3)
    cuts = np.log((1 - share) / share)
    model = adam({"weights": np.zeros(len(weighed)), "first": cuts[0] if top else 0.0,
                  "gaps": np.log(np.maximum(np.diff(cuts), 1e-2))}, gradient)
    cuts, place = thresholds(model), {int(b): i for i, b in enumerate(weighed)}

    def tails(text: str) -> list[float]:
        at = sorted(place[b] for b in place.keys() & features(text))
        return sigmoid(model["weights"][at].sum() - cuts).tolist()

    return tails


def with_quality(docs: DataFrame, labels: DataFrame, grade: str = GRADE, least: int = 1,
                 known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`docs` with expected_grade, p_selected = P(grade >= `least`) and selected (p_selected is
    0.5 or more).

    `grade` is an SQL expression over `labels` for a whole number from 0 on. The model is fitted
    on at most `sample_rows` labelled rows whose texts are in `known`, by default `docs`. A null
    text counts as an empty one. Repeated rows get equal results. With no labels that reach
    grade `least`, nothing can be told apart: p_selected is 1. Columns of `docs` with these names
    are replaced."""
    buckets, grades = labelled_sample(docs if known is None else known, labels, grade, features,
                                      id_col, text_col, sample_rows)
    tails = fit(buckets, grades)

    def score(text: str) -> tuple[float, float]:
        found = tails(text)
        return sum(found), found[least - 1] if len(found) >= least else 1.0

    return scored(docs, score, ["expected_grade", "p_selected"], text_col).withColumn(
        "selected", F.col("p_selected") >= 0.5)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade and selection of every document, from labels outside the held-out fifth."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out("doc_id"))
    return with_quality(docs, labels).select(
        "doc_id", held_out("doc_id").alias("held_out"), "expected_grade", "p_selected", "selected")
