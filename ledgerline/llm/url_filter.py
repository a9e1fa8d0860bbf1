"""Accepts or blocks URLs by rules, and by character language models where no rule speaks.

The URLs that rules accept and those that they block each train a variable-order Markov model
over characters. A character's probability mixes the counts behind all contexts up to five
characters, longer ones counting for more as they have been seen more often. A URL's score is
the difference of its log-likelihoods under the two models per character. The limit for the
score is set on rule-judged URLs that took no part in the counts. The counts stay in a table
that grows with the URLs, and scores are joined from it.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize, read_table, work_dir

# (host, path, verdict): fits the host and its subdomains where the path starts alike.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
LONGEST_CONTEXT = 5
# Weight of a context's shorter neighbour, in observations.
PRIOR = 2.0
SCORE_STEP = 0.01
# Gains are added up as whole parts of this size, so that a sum doesn't depend on its order.
GAIN_PARTS = 10**9


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first :// up to /, ? or #, A-Z in lower case; path: then up to ? or #.
    Both are empty for a null URL or one without ://."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _ruled(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Adds rule and ruling, of the longest rule that fits."""
    rule = ruling = F
    for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(path)
        rule, ruling = rule.when(fits, host + path), ruling.when(fits, verdict)
    return urls.select("*", (F.lit(None).cast("string") if rule is F else rule).alias("rule"),
                       (F.lit(None).cast("string") if ruling is F else ruling).alias("ruling"))


def _strings(url: str) -> list[str]:
    """Each character of the URL and of its end, behind contexts of 0 to LONGEST_CONTEXT."""
    text = "\x02" + url + "\x03"
    return [text[i - n:i + 1] for i in range(1, len(text)) for n in range(min(i, LONGEST_CONTEXT) + 1)]


def count_strings(ruled: DataFrame) -> DataFrame:
    """(text, allowed, blocked): how often each string occurs in URLs of either ruling."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held(counts):
            texts = list(counts[0].keys() | counts[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), *(pa.array([c[t] for t in texts], pa.int64()) for c in counts)],
                names=["text", "allowed", "blocked"])

        counts = (Counter(), Counter())
        for batch in batches:
            for url, ruling in zip(*(c.to_pylist() for c in batch.columns)):
                counts[ruling == "block"].update(_strings(url))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield held(counts)
                counts = (Counter(), Counter())
        yield held(counts)

    return ruled.select("url", "ruling").mapInArrow(run, "text string, allowed long, blocked long").groupBy(
        "text").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))


def _endings(urls: DataFrame) -> DataFrame:
    """(row, ending, times): each character of a URL and of its end, behind its longest context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows, endings, times = [], [], []
                for row, url in zip(*(c.to_pylist() for c in batch.slice(part, 500).columns)):
                    text = "\x02" + url + "\x03"
                    found = Counter(text[max(0, i - LONGEST_CONTEXT):i + 1] for i in range(1, len(text)))
                    rows += [row] * len(found)
                    endings += found.keys()
                    times += found.values()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array(endings, pa.string()), pa.array(times, pa.int64())],
                    names=["row", "ending", "times"])

    return urls.select("row", "url").mapInArrow(run, "row long, ending string, times long")


def _gains(endings: DataFrame, counts: DataFrame) -> DataFrame:
    """(ending, gain): the logarithm of how much likelier the last character of each distinct
    ending is among accepted URLs than among blocked ones, in GAIN_PARTS. Endings whose last
    character was never seen are left out."""
    context = Window.partitionBy(F.expr("left(text, length(text) - 1)"))
    seen = counts.select("text", *(F.struct(
        F.col(c).alias("n"), F.sum(c).over(context).alias("total")).alias(c) for c in ("allowed", "blocked")))
    # A string that was seen was also seen behind each shorter context.
    suffixes = F.transform(F.sequence(F.lit(1), F.length("ending")), lambda n: F.expr("ending").substr(-n, n))
    known = endings.select("ending").distinct().select("ending", F.explode(suffixes).alias("text")).join(
        seen.hint("merge"), "text").groupBy("ending").agg(F.sort_array(F.collect_list(F.struct(
            F.length("text").alias("size"), "allowed", "blocked"))).alias("known"))

    def chance(ruling: str) -> Column:
        return F.aggregate("known", F.lit(1 / 256), lambda shorter, s: (
            s[ruling]["n"] + PRIOR * shorter) / (s[ruling]["total"] + PRIOR))

    return known.select("ending", F.round(
        F.log(chance("allowed") / chance("blocked")) * GAIN_PARTS).cast("long").alias("gain"))


def _scored(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds score to rows that have a url and a distinct row number. All joins are merge joins: the
    tables of strings are small as compressed files, but many times larger in the driver's memory,
    where a broadcast would gather them."""
    endings = _endings(urls)
    sums = endings.join(_gains(endings, counts).hint("merge"), "ending").groupBy("row").agg(
        F.sum(F.col("times") * F.col("gain")).alias("gain"))
    return urls.join(sums.hint("merge"), "row", "left").withColumn(
        "score", F.coalesce(F.col("gain") / GAIN_PARTS / (F.length("url") + 1), F.lit(0.0))).drop("row", "gain")


def _limit(scored: DataFrame) -> float:
    """The score at which the smallest shares of accepted and blocked URLs fall on the wrong side,
    in the middle of the best range. It is read off counts per score step."""
    steps = scored.groupBy(F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(
        F.col("score") / SCORE_STEP))).alias("step")).agg(
        F.count_if(F.col("ruling") == "allow").alias("a"), F.count_if(F.col("ruling") == "block").alias("b")).toPandas()
    if not steps.a.sum() or not steps.b.sum():
        return 0.0
    a, b = np.zeros(2002), np.zeros(2002)
    at = steps.step.to_numpy(int) + 1000
    a[at + 1], b[at + 1] = steps.a, steps.b
    wrong = a.cumsum() / a.sum() + 1 - b.cumsum() / b.sum()
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(best[len(best) // 2] - 1000) * SCORE_STEP


def judged(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id",
           url_col: str = "url") -> DataFrame:
    """Returns for each row of `pages`: `id_col`, host, path, rule (the longest that fits, as host
    and path; null if none does), verdict (allow or block), and score, positive where the URL
    resembles accepted ones more. Where no rule fits, the verdict is allow if the score reaches
    the limit.

    A null URL counts as empty. Repeated rows are judged alike. With no URLs of one ruling to
    learn from, all others are allowed. An empty table gives no rows."""
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        host.alias("host"), path.alias("path"))
    ruled = materialize(_ruled(urls, rules).withColumn("row", F.monotonically_increasing_id()),
                        work_dir(spark, "urls"))
    apart = F.crc32("url") % 10 == 0
    counts = materialize(count_strings(ruled.where(F.col("ruling").isNotNull() & ~apart)),
                         work_dir(spark, "url-strings"))
    both = counts.agg((F.max("allowed") > 0) & (F.max("blocked") > 0)).first()[0]
    scored = materialize(_scored(ruled, counts), work_dir(spark, "url-scores")) if both else ruled.withColumn(
        "score", F.lit(0.0))
    limit = _limit(scored.where(F.col("ruling").isNotNull() & apart)) if both else 0.0
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("ruling", F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict"),
        "score")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return judged(read_table(spark, base, "pages"))
