"""Groups spelling variants: words that one inserted, deleted or replaced letter tells apart.

A word with a terminator is turned so that each place where an edit can happen comes last in
some rotation ("cat|" turns to "at|c", "t|ca", "|cat"). Neighbours then share the whole
rotation but for its last sign, so sorting all rotations by that prefix puts them side by side.
For a given prefix a word follows from its last sign alone, so a group has at most one word for
each letter of the alphabet, however common the prefix. Scanning a group tells each of its words
how many neighbours it has there and which of them is the most frequent; no pairs are written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hashed_terms import slices
from ledgerline.operators.numbering import numbered
from ledgerline.sources.storage import materialize, work_dir

WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A form must be this many times as frequent as its variant.
FORM_RATIO = 2
TERMINATOR = "|"
# Longer rotations are sorted by fingerprints of their two parts, so that a word of a million
# letters doesn't have a million rotations of a million letters.
LONGEST_WRITTEN = 64
_MODULUS, _BASE = (1 << 127) - 1, 0x5DEECE66D5DEECE66D
# What a rotation's prefix leaves out: nothing, or a letter that does or doesn't begin its run.
WHOLE, FIRST_OF_RUN, LATER_OF_RUN = 0, 1, 2


def lower_ascii(text: str) -> str:
    """A-Z in lower case; other letters stay."""
    return text.encode("utf-8", "replace").lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of the letters A-Z, a-z and U+00C0 to U+00FF occurs in the
    whole texts, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in slices(text.as_py()):
                    counts.update(WORD.findall(lower_ascii(part)))
                if len(counts) > 500_000:
                    yield held()
                    counts = Counter()
        yield held()

    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _fingerprints(letters: str) -> list[int]:
    """One for each beginning of `letters`, the empty one first."""
    found = [0]
    for letter in letters:
        found.append((found[-1] * _BASE + ord(letter)) % _MODULUS)
    return found


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """(prefix, what it leaves out) for each rotation of the word that a neighbour may share."""
    n = len(word)
    if n + 1 > LONGEST_WRITTEN:
        heads, tails = _fingerprints(word), _fingerprints(word[::-1])[::-1]

    def prefix(start: int, end: int) -> str:
        if n - start + 1 + end <= LONGEST_WRITTEN:
            return word[start:] + TERMINATOR + word[:end]
        return f"{n - start}:{tails[start]:x}:{heads[end]:x}"

    for i in range(n + 1):
        yield prefix(i, i), WHOLE
        if i < n:
            # Deleting any letter of a run gives the same word, which must count once.
            yield prefix(i + 1, i), LATER_OF_RUN if i and word[i - 1] == word[i] else FIRST_OF_RUN


def _neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for each of `words` (id, word, n) that has neighbours; best is the
    negative n and the id of the most frequent one, the smallest id first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = ((prefix, left_out, word_id, n) for word_id, word, n in zip(*(c.to_pylist() for c in batch.columns))
                      for prefix, left_out in rotations(word))
            while some := list(islice(turned, 50_000)):
                kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)],
                                                 names=["prefix", "left_out", "id", "n"])

    turned = words.select("id", "word", "n").mapInArrow(run, "prefix string, left_out int, id long, n long")
    group = Window.partitionBy("prefix").orderBy(F.desc("n"), "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = F.struct((-F.col("n")).alias("rarity"), "id")
    whole, edited, first = (F.count_if(c).over(group) for c in (
        F.col("left_out") == WHOLE, F.col("left_out") != WHOLE, F.col("left_out") == FIRST_OF_RUN))
    # Words that leave a letter out differ by a replacement; the whole one lacks that letter.
    near = F.when(F.col("left_out") == WHOLE, first).when(
        F.col("left_out") == FIRST_OF_RUN, edited - 1 + whole).otherwise(edited - 1)
    scanned = turned.select("id", near.alias("near"), F.first(ranked).over(group).alias("top"),
                            F.nth_value(ranked, 2).over(group).alias("second")).where("second IS NOT NULL")
    return scanned.groupBy("id").agg(F.sum("near").alias("n_near"), F.min(
        F.when(F.col("top.id") == F.col("id"), F.col("second")).otherwise(F.col("top"))).alias("best"))


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """(id, root): where following `forms` (id, form) leads. Each pass doubles the steps taken,
    and since each form is more frequent than its variant by a factor, a few passes do."""
    roots = forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved"))
    for step in range(64):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{path}/{step}")
        if roots.where("moved").isEmpty():
            break
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The words of `docs` with the more usual spelling of each.

    Returns a row for each word of at least `least_letters` letters that occurs at least
    `least_count` times: word, form (the most frequent word that one letter tells apart, ties to
    the first in code-point order, if it is at least `ratio` times as frequent; else null), root
    (where following forms ends; the word itself without a form), n, n_near (its neighbours
    among these words) and form_n.

    Null and empty texts have no words, and repeated rows count as often as they occur. A word
    of any length is compared whole. An empty table gives no rows. Other columns are ignored."""
    spark = docs.sparkSession
    path = work_dir(spark, "spelling")
    counted = word_counts(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    # Ids in code-point order stand for the words from here on.
    words = materialize(numbered(counted, [F.col("word")], "id"), f"{path}/words")
    near = words.select("id", "n").join(_neighbours(words), "id")
    near = materialize(near.select("id", "n_near", F.when(
        -F.col("best.rarity") >= ratio * F.col("n"), F.col("best.id")).alias("form")), f"{path}/near")
    roots = _roots(near.where("form IS NOT NULL"), f"{path}/roots")
    forms = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return words.join(near, "id", "left").join(forms, "form", "left").join(roots, "id", "left").join(
        ends, "root", "left").select(
            "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
