"""Finds documents with equal text by comparing recipes of content-defined chunks.

A text without its white space is cut where its content says so, so equal passages give equal
chunks wherever they stand. A chunk is known by its SHA-256 digest. The chunk table lists each
digest once and checks that it stands for one content. A document's recipe is the ordered
list of its chunks' digests, about a thirtieth of its text. Documents are equal when their
recipes are, so no text ever leaves the task that read it. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize, read_table, work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Beyond its 512th character a chunk ends after the first end of a sentence behind a Latin vowel, or
# after one of a few letters of each other script: those whose code ends in these hexadecimal digits.
# Text without any is cut at 8,192 characters.
LETTER_CODES = ["44-47", "C6-C7", "E4-E7"]
_LETTERS = "".join(f"\\u{block:02X}{a}-\\u{block:02X}{b}" for a, b in (c.split("-") for c in LETTER_CODES)
                   for block in range(1, 0xD8))
CHUNK = rf"(?s).{{512,8190}}?(?:[aeiou][.!?]|(?![\x00-\xFF])[{_LETTERS}])|.{{1,8192}}"


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, chars (code points of the original text), text_sha256 (of the text without white
    space) and recipe (ordered chunks: digest, a second hash, chars) of each document."""
    bare = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"),
        F.regexp_replace(F.coalesce(text_col, F.lit("")), WHITE_SPACE, "").alias("bare"))
    cut = bare.select("id", "chars", F.sha2("bare", 256).alias("text_sha256"),
                      F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("chunks"))
    return cut.select("id", "chars", "text_sha256", F.transform("chunks", lambda c: F.struct(
        F.unhex(F.sha2(c, 256)).alias("digest"), F.xxhash64(c).alias("check"),
        F.char_length(c).alias("chars"))).alias("recipe"))


def chunk_table(stored: DataFrame) -> DataFrame:
    """One row per distinct chunk of stored recipes: digest, chars, copies and verified: no other
    content was seen under the digest."""
    return stored.select(F.explode("recipe").alias("c")).groupBy("c.digest").agg(
        F.max("c.chars").alias("chars"), F.count(F.lit(1)).alias("copies"),
        ((F.min("c.check") == F.max("c.check")) & (F.min("c.chars") == F.max("c.chars"))
         ).alias("verified"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose texts are equal apart from white space (space and \\t to \\r).

    Returns for each row of `docs`: `id_col`, keep_id (of the group's longest original text, then
    the smallest id), group_size, kept (whether this is that document) and text_sha256. A null
    text counts as empty, and all empty texts form a group. Repeated rows count one by one in
    group_size and share their id's verdict. An empty table gives no rows."""
    spark = docs.sparkSession
    stored = materialize(recipes(docs, id_col, text_col), work_dir(spark, "recipes"))
    if not chunk_table(stored).where(~F.col("verified")).isEmpty():
        raise ArithmeticError("two different chunks share a SHA-256 digest")
    listed = stored.select("id", "chars", "text_sha256", F.col("recipe.digest").alias("recipe"))
    groups = listed.groupBy("recipe").agg(
        F.min(F.struct((-F.col("chars")).alias("shortness"), "id")).alias("keep"),
        F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("keep.id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group to keep."""
    return exact_copies(read_table(spark, base, "documents"))
