"""Loading a partner's untidy text file."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import balances, quality
from ledgerline.schema import EVENTS_TEXT
from ledgerline.sources import partner_files, raw_table
from ledgerline.sources.mart_table import VersionedTable
from tests.rows import Event, as_text


def read(spark, **values):
    row = as_text(spark, [Event()]).first().asDict() | values
    return partner_files.partner_rows(spark.createDataFrame([[row[c] for c in EVENTS_TEXT.names]], EVENTS_TEXT)).first()


@pytest.mark.parametrize("text,value", [
    ("1,234.50", "1234.50"), ("1e3", "1000"), (" +7. ", "7"), (".5", "0.50"), ("-1,000,000.00E-4", "-100"), ("12.3400", "12.34"),
    ("0e9", "0"), ("000012", "12"), ("1e-2", "0.01"), ("9999999999999999.99", "9999999999999999.99"),
    ("12.345", None), ("1,23", None), ("1,2345", None), (",123", None), ("abc", None), ("1 000", None), ("NaN", None), ("1e-30", None),
    ("12.3400000000000000000001", None), ("99999999999999999", None), ("1e99999", None), ("٣", None),
])
def test_amounts_have_one_plain_meaning(spark, text, value):
    row = read(spark, signed_amount=text)
    assert row.signed_amount == (None if value is None else Decimal(value))
    assert row.status == ("loaded" if value else "unreadable")


@pytest.mark.parametrize("text,status", [
    ("2026-06-01T09:15:00Z", "loaded"), ("2026-06-01 09:15:00Z", "loaded"), (" 2026-06-01T09:15:00\n", "loaded"),
    ("2026-06-31 09:15:00", "unreadable"), ("2026-06-01", "unreadable"), ("01.06.2026 09:15:00", "unreadable"), (" ", "incomplete")])
def test_times(spark, text, status):
    row = read(spark, event_ts=text)
    assert (row.event_ts, row.status) == (datetime(2026, 6, 1, 9, 15) if status == "loaded" else None, status)


def test_a_file_is_loaded_once(spark, scratch):
    file = as_text(spark, [Event(" a "), Event("a"), Event("a", datetime(2026, 6, 1, 8)), Event("b", event_type=" ORDER"), Event("b", event_type="order"),
                           Event("", amount=None), Event("big", amount=Decimal("10000.01")), Event("big", amount=Decimal("-10000"))])
    mart = VersionedTable(spark, f"{scratch}/mart")
    for _ in range(2):
        rows, counts = partner_files.load_partner_file(spark, file, f"{scratch}/raw", f"{scratch}/quarantine", mart)
        assert counts == {"loaded": 3, "duplicate": 3, "incomplete": 1, "out_of_range": 1} and rows.count() == 8
        stored = raw_table.read_raw(spark, f"{scratch}/raw")
        assert sorted((r.event_id, r.event_ts.hour, r.event_type) for r in stored.collect()) == [
            ("a", 8, "order"), ("b", 9, "order"), ("big", 9, "order")]
        aside = spark.read.parquet(f"{scratch}/quarantine")
        assert aside.count() == 5 and aside.where("event_id = ' a ' AND status = 'duplicate'").count() == 1
        assert mart.read().count() == 1


def test_loaded_rows_pass_the_gate(spark, data_dir):
    text = spark.read.parquet(os.path.join(data_dir, "odd", "upload_text.parquet"))
    rows = partner_files.partner_rows(text)
    assert rows.count() == text.count()
    loaded = rows.where(F.col("status") == "loaded")
    assert loaded.count() > 0 and not quality.gate_verdict(quality.dq_report(loaded)).first().blocking
    assert balances.daily_balance(loaded).count() > 0
