"""Finds damage in replicas of web archives by comparing hash trees.

Each record of an archive file is hashed. Records whose offsets fall in the same range of the
file are hashed together in order, and so are the hashes of neighbouring ranges, up to one
root for each file. Two replicas first compare roots. Only below a mismatch are the next
smaller ranges compared, down to the records that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import bounded_broadcast
from ledgerline.sources.storage import materialize, work_dir

FILE_RECORDS = 1000
RANGE_BYTES, CHILDREN = 1 << 16, 16


def archive_records(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url",
                    body_col: str = "html") -> DataFrame:
    """Pages as WARC/1.1 resource records: record_key, file, offset in the file, and record (its
    bytes). Each file holds up to FILE_RECORDS records. Null URLs and bodies count as empty."""
    body = F.encode(F.coalesce(body_col, F.lit("")), "UTF-8")
    number = F.monotonically_increasing_id()
    path = work_dir(pages.sparkSession, "archive")
    numbered = materialize(pages.select(
        F.col(id_col).alias("record_key"), number.alias("number"), F.coalesce(url_col, F.lit("")).alias("url"),
        body.alias("body")), f"{path}/pages")
    digest = F.md5(F.concat_ws(" ", "number", "url"))
    uuid = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), "url",
                    F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:uuid:"), uuid,
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), F.lit("\r\n\r\n"))
    records = numbered.select(
        "record_key", "number", F.floor(F.col("number") / FILE_RECORDS).alias("file"),
        F.concat(F.encode(head, "UTF-8"), "body", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    # Offsets need lengths only; as long as their table is small, no record moves for them.
    before = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("record").cast("long")
    offsets = materialize(records.select("file", "number", size.alias("size")).select(
        "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")), f"{path}/offsets")
    return records.join(bounded_broadcast(offsets), "number").select("record_key", "file", "offset", "record")


def _levels(records: DataFrame, top: int, path: str) -> list[DataFrame]:
    """Tables of (file, place, hash), from records, placed by offset, up to one root a file."""
    levels = [materialize(records.select(
        "file", F.col("offset").alias("place"), F.octet_length("record").alias("length"), "record_key",
        F.sha2("record", 256).alias("hash")), f"{path}/0")]
    for level in range(1, top + 1):
        width = RANGE_BYTES if level == 1 else CHILDREN
        ordered = F.sort_array(F.collect_list(F.struct("place", "hash")))
        levels.append(materialize(levels[-1].select(
            "file", F.floor(F.col("place") / width).alias("parent"), "place", "hash").groupBy("file", "parent").agg(
            F.sha2(F.to_json(ordered), 256).alias("hash")).withColumnRenamed("parent", "place"), f"{path}/{level}"))
    return levels


def damaged_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Where `replica` differs from `primary`; both have record_key, file, offset and record.

    Returns record_key, file, offset, length and damage: altered, missing (from the replica) or
    extra, with both hashes. Equal replicas, two empty ones too, give no rows. Two records at one
    offset of a file are compared in any pairing. A null file or offset counts as a value of its
    own, a null record as altered unless both are null."""
    last = primary.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    top, width = 1, RANGE_BYTES
    while width <= last:
        top, width = top + 1, width * CHILDREN
    path = work_dir(primary.sparkSession, "fixity")
    ours, theirs = _levels(primary, top, f"{path}/primary"), _levels(replica, top, f"{path}/replica")
    suspects = None
    for level in range(top, -1, -1):
        sides = []
        for name, levels in (("a", ours), ("b", theirs)):
            side = levels[level]
            if suspects is not None:
                width = RANGE_BYTES if level == 0 else CHILDREN
                side = side.withColumn("parent", F.floor(F.col("place") / width)).alias("s").join(
                    suspects.alias("p"), F.expr("s.file <=> p.file AND s.parent <=> p.place"), "left_semi").drop("parent")
            sides.append(side.withColumn("here", F.lit(True)).alias(name))
        differing = sides[0].join(sides[1], F.expr("a.file <=> b.file AND a.place <=> b.place"), "full").where(
            "NOT (a.here <=> b.here AND a.hash <=> b.hash)")
        if level:
            suspects = differing.selectExpr("IF(a.here, a.file, b.file) file", "IF(a.here, a.place, b.place) place")
    return differing.selectExpr(
        "IF(a.here, a.record_key, b.record_key) record_key", "IF(a.here, a.file, b.file) file",
        "IF(a.here, a.place, b.place) offset", "IF(a.here, a.length, b.length) length",
        "CASE WHEN b.here IS NULL THEN 'missing' WHEN a.here IS NULL THEN 'extra' ELSE 'altered' END damage",
        "a.hash expected_sha256", "b.hash found_sha256")
