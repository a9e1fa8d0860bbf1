"""The kept row of each event id, and balances updated from it."""

import datetime as dt
import glob
import random
from decimal import Decimal

import pytest

from ledgerline.operators import balances, joins, staging
from ledgerline.plans import jobs
from ledgerline.sources import raw_table
from ledgerline.sources.kept_rows import KeptRows
from ledgerline.sources.mart_table import VersionedTable, publish_mart
from tests.rows import Event, raw, typed


def begun(spark, scratch, history, buckets=4):
    """A raw table, its mart and its kept rows, all over the given events."""
    path, mart = f"{scratch}/raw", VersionedTable(spark, f"{scratch}/mart")
    kept = KeptRows(spark, f"{scratch}/kept", buckets)
    rows = raw(spark, history)
    raw_table.write_raw(rows, path)
    kept.begin(staging.staged_events(rows))
    publish_mart(mart, balances.daily_balance(rows))
    return path, mart, kept


def some_events(rng, n):
    """Random deliveries of few ids, so that most are copies; some lack a key or an amount."""
    return [Event(rng.choice([None, "", *"abcdefghijkl"]),
                  rng.choice([None, *(dt.datetime(2026, m, d, h) for m in (5, 6, 7) for d in (1, 2) for h in (3, 9))]),
                  rng.choice([None, "", "A", "B", "C"]),
                  signed_amount=rng.choice([None, Decimal("5.00"), Decimal("-2.50"), Decimal("0.00")]))
            for _ in range(n)]


def test_updates_equal_balances_over_all_events(spark, scratch):
    rng = random.Random(11)
    events = some_events(rng, 12)
    path, mart, kept = begun(spark, scratch, events)
    for i in range(3):
        new = some_events(rng, 6)
        events += new
        got = jobs.incremental_balance(spark, path, mart, typed(spark, new), f"{scratch}/o{i}", kept=kept)
        assert sorted(got.collect()) == sorted(balances.daily_balance(typed(spark, events)).collect())
    staged = staging.staged_events(typed(spark, events))
    assert sorted(map(str, kept.events().collect())) == sorted(map(str, staged.collect()))
    assert raw_table.read_raw(spark, path).count() == len(events)


def test_a_table_may_begin_empty_and_take_in_nothing(spark, scratch):
    path, mart, kept = begun(spark, scratch, [])
    got = jobs.incremental_balance(spark, path, mart, typed(spark, []), f"{scratch}/o1", kept=kept)
    assert got.count() == 0
    got = jobs.incremental_balance(spark, path, mart, typed(spark, [Event()]), f"{scratch}/o2", kept=kept)
    assert [r.running_balance for r in got.collect()] == [Decimal("10.00")]


@pytest.mark.parametrize("stop", ["publish_mart", "_first_days"])
def test_a_load_that_stopped_can_run_again(spark, scratch, monkeypatch, stop):
    path, mart, kept = begun(spark, scratch, [Event("x", dt.datetime(2026, 6, 5), "A"),
                                              Event("y", dt.datetime(2026, 6, 6), "A")])
    # An earlier copy moves x from seller A to seller B.
    new = typed(spark, [Event("x", dt.datetime(2026, 6, 3), "B")])
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, stop, lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.incremental_balance(spark, path, mart, new, f"{scratch}/o1", load="n7", kept=kept)
    for again in ("o2", "o3"):
        got = jobs.incremental_balance(spark, path, mart, new, f"{scratch}/{again}", load="n7", kept=kept)
        assert {(r.dt.day, r.seller_id, r.running_balance) for r in got.collect()} == {
            (6, "A", Decimal("10.00")), (3, "B", Decimal("10.00"))}


def test_an_update_reads_only_the_buckets_of_its_ids(spark, scratch):
    path, mart, kept = begun(spark, scratch, [Event(f"e{i}") for i in range(40)], buckets=8)
    hit = kept.events().where("event_id = 'e5'").select(kept._bucket()).first()[0]
    others = [f for f in glob.glob(f"{scratch}/kept/rows-8/bucket=*/*/*.parquet") if f"bucket={hit}/" not in f]
    assert others
    for file in [*others, *glob.glob(f"{path}/event_date=*/*/*.parquet")]:
        with open(file, "wb") as f:
            f.write(b"made up for the test: no reader gets past this")
    new = typed(spark, [Event("e5", dt.datetime(2026, 6, 1, 2), signed_amount=Decimal("4.00"))])
    got = jobs.incremental_balance(spark, path, mart, new, f"{scratch}/openings", kept=kept)
    assert [r.running_balance for r in got.collect()] == [Decimal("394.00")]


def test_beginning_computes_the_events_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    events = typed(spark, [Event(f"e{i}") for i in range(7)])
    kept = KeptRows(spark, f"{scratch}/kept", 2)
    kept.begin(events.mapInArrow(count, events.schema))
    assert seen.value == 7
    assert kept.daily_flows().first().net_change == Decimal("70.00")


def test_ids_of_a_large_load_are_sent_in_turns(spark, scratch, monkeypatch):
    history = [Event(f"e{i}", dt.datetime(2026, 6, 5)) for i in range(60)]
    path, mart, kept = begun(spark, scratch, history, buckets=16)
    new = [Event(f"e{i}", dt.datetime(2026, 6, 4 + i % 3), "B") for i in range(30, 90)]
    sent, broadcast = [], joins.bounded_broadcast
    with monkeypatch.context() as few:
        few.setattr(joins, "BROADCAST_ROW_LIMIT", 30)
        few.setattr(joins, "bounded_broadcast", lambda ids: (sent.append(ids.count()) if ids.columns == ["event_id"] else None, broadcast(ids))[1])
        got = jobs.incremental_balance(spark, path, mart, typed(spark, new), f"{scratch}/openings", kept=kept)
    assert sum(sent) == 60 and max(sent) <= 30
    assert sorted(got.collect()) == sorted(balances.daily_balance(typed(spark, history + new)).collect())


def test_a_table_keeps_the_buckets_it_was_begun_with(spark, scratch, monkeypatch):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = KeptRows(spark, f"{scratch}/kept")
    kept.begin(staging.staged_events(typed(spark, [Event(f"e{i}") for i in range(200)])))
    # One file each: deduplication had put every bucket into one task.
    assert len(glob.glob(f"{scratch}/kept/rows-{partitions}/bucket=*/*/*.parquet")) == partitions
    monkeypatch.setattr("ledgerline.sources.kept_rows.MOST_BUCKETS", 1)
    assert KeptRows(spark, f"{scratch}/kept").buckets == partitions
