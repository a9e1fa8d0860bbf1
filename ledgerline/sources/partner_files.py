"""Loads the untidy text files of partners.

Each value is read with the one plain meaning it can have: white space around it says nothing, a time
may carry a T or a Z, and an amount grouping commas or an exponent. What can't be read so isn't
guessed at: the row goes to a quarantine table as the file had it, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import decimal_lit, parse_timestamp_text
from ledgerline.functions.columns import NUMBER_TEXT
from ledgerline.operators import balances
from ledgerline.schema import DEFAULT_MAX_AMOUNT, EVENT_COLUMNS, MONEY, TIE_BREAK_COLUMNS
from ledgerline.sources.mart_table import VersionedTable, publish_mart
from ledgerline.sources.raw_table import read_raw, stamp_loaded_at, write_raw
from ledgerline.sources.storage import materialize, work_dir

OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})Z?\z"
GROUPED_NUMBER = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?([eE][+-]?\d+)?\z"
LOADED, DELIVERED = "loaded", "delivered"


def _tidy(name: str) -> Column:
    text = F.regexp_replace(name, OUTER_SPACE, "")
    return F.when(text != "", F.lower(text) if name in ("event_type", "direction") else text)


def _time(text: Column) -> Column:
    return parse_timestamp_text(F.when(text.rlike(TIME), F.regexp_replace(text, TIME, "$1 $2")))[0]


def _money(text: Column) -> Column:
    """The number as money if it is one to the cent; NULL if it isn't or would have to be rounded."""
    plain = F.when(text.rlike(GROUPED_NUMBER), F.translate(text, ",", "")).otherwise(text)
    # Digits without leading and trailing zeros. Money has 18 at most, and so many are cast exactly.
    digits = F.regexp_replace(F.regexp_replace(plain, r"[eE].*\z|[^0-9eE]", ""), r"^0+|0+\z", "")
    exact = plain.try_cast("decimal(38,18)")
    money = exact.try_cast(MONEY)
    fits = plain.rlike(NUMBER_TEXT) & (F.length(digits) <= 18) & (money == exact) & ((exact != 0) | (digits == ""))
    return F.when(fits, money)


def partner_rows(text: DataFrame) -> DataFrame:
    """One row for each row of `text` (the nine columns as text): the columns cleaned and typed, NULL
    where unreadable; status; and delivered, the row as the file had it.

    The status is the first that applies: unreadable (a time or amount that can't be read), incomplete
    (no event_id, event_ts, seller_id or amount), out_of_range, duplicate (another row of the file has
    the event's earliest version, or is its equal) or loaded."""
    path = work_dir(text.sparkSession, "partner-file")
    typed = {"event_ts": _time, "amount": _money, "signed_amount": _money}
    tidy = text.select(*[_tidy(c).alias(c) for c in EVENT_COLUMNS], F.struct(*EVENT_COLUMNS).alias(DELIVERED))
    read = {c: typed[c](F.col(c)) if c in typed else F.col(c) for c in EVENT_COLUMNS}
    unreadable = F.lit(False)
    for c in typed:
        unreadable = unreadable | (F.col(c).isNotNull() & read[c].isNull())
    rows = tidy.select(*[v.alias(c) for c, v in read.items()], DELIVERED, unreadable.alias("unreadable"))
    missing = F.lit(False)
    for c in ("event_id", "event_ts", "seller_id", "amount"):
        missing = missing | F.col(c).isNull()
    judged = rows.withColumn("status", F.when(F.col("unreadable"), "unreadable").when(missing, "incomplete").when(
        F.abs("amount") > decimal_lit(DEFAULT_MAX_AMOUNT), "out_of_range").otherwise(LOADED)).drop("unreadable")
    stored = materialize(judged.withColumn("row", F.monotonically_increasing_id()), f"{path}/rows")
    # Aggregated before the shuffle, so an id that fills the file costs a row per task.
    first = stored.where(F.col("status") == LOADED).groupBy("event_id").agg(
        F.min(F.struct("event_ts", *TIE_BREAK_COLUMNS, "row")).alias("first"))
    kept = first.select(F.col("first.row").alias("row"), F.lit(True).alias("kept"))
    status = F.when((F.col("status") == LOADED) & F.col("kept").isNull(), "duplicate").otherwise(F.col("status"))
    return stored.join(kept, "row", "left").select(*EVENT_COLUMNS, status.alias("status"), DELIVERED)


def load_partner_file(spark: SparkSession, text: DataFrame, raw_path: str, quarantine_path: str,
                      mart: VersionedTable) -> tuple[DataFrame, dict[str, int]]:
    """Adds the file's good rows to the raw table, writes the others to the quarantine table and
    rebuilds the balance mart. Returns all rows with their status, and how many have which.

    A file is known by its content: loading it again replaces what it had added."""
    rows = materialize(partner_rows(text), f"{work_dir(spark, 'partner-load')}/rows")
    n, content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(DELIVERED).cast("decimal(38)"))).first()
    load = f"file-{n}-{content or 0}"
    write_raw(stamp_loaded_at(rows.where(F.col("status") == LOADED)), raw_path, load=load)
    rows.where(F.col("status") != LOADED).select(f"{DELIVERED}.*", "status").write.mode("overwrite").parquet(
        f"{quarantine_path.rstrip('/')}/load={load}")
    publish_mart(mart, balances.daily_balance(read_raw(spark, raw_path)))
    counts = {r.status: r["count"] for r in rows.groupBy("status").count().collect()}
    return rows.drop(DELIVERED), counts
