"""Settlement of payouts, the history of the mart, and compaction of the raw table."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import balances, payables
from ledgerline.sources import compaction, raw_table, storage
from ledgerline.sources.history_table import BalanceHistory
from ledgerline.sources.storage import folder_names
from tests.rows import Event, raw, typed


def settled_by_hand(events):
    rows = []
    for seller in {e.seller_id for e in events}:
        mine = sorted((e for e in events if e.seller_id == seller and e.signed_amount), key=lambda e: (e.event_ts, e.event_id))
        came, went = ([[e.event_id, abs(e.signed_amount)] for e in mine if (e.signed_amount > 0) == way] for way in (True, False))
        while came or went:
            amount = min(x[0][1] for x in (came, went) if x)
            rows.append((seller, came[0][0] if came else None, went[0][0] if went else None, amount))
            for side in (came, went):
                if side:
                    side[0][1] -= amount
                    if not side[0][1]:
                        del side[0]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("marks", [payables.MARKS_PER_RANGE, 7])
def test_payouts_use_up_orders_in_turn(spark, monkeypatch, marks):
    monkeypatch.setattr(payables, "MARKS_PER_RANGE", marks)
    draw = random.Random(4)
    events = [Event(f"e{i:03}", datetime(2026, 6, 1) + timedelta(hours=draw.randrange(200)), draw.choice(["A", "a", "B", "C"]),
                    signed_amount=draw.choice([None, Decimal(0), *(Decimal(draw.randint(-9, 12)) for _ in range(9))]))
              for i in range(400)]
    events += [Event("only-in", seller_id="D"), Event("only-out", seller_id="E", signed_amount=Decimal(-5))]
    got = payables.payout_settlement(typed(spark, events)).collect()
    assert sorted(((r.seller_id, r.in_event_id, r.out_event_id, r.amount) for r in got), key=repr) == settled_by_hand(events)
    assert payables.payout_settlement(typed(spark, [])).count() == 0


def test_an_idle_seller_keeps_its_balance_in_the_report(spark):
    staged = typed(spark, [
        Event("a", datetime(2026, 1, 5)), Event("b", datetime(2026, 1, 6), "K8", "payout", signed_amount=Decimal(-4)),
        Event("c", datetime(2026, 3, 5), "K8", signed_amount=Decimal(6)), Event("d", datetime(2026, 3, 6), "K8", None, signed_amount=None)])
    rows = payables.payables_rollforward(staged, balances.balances_from_staged(staged)).orderBy("month").collect()
    assert [tuple(map(int, r)) for r in rows] == [(202601, 0, 10, -4, 0, 0, 0, 6, 10, 4), (202603, 6, 6, 0, 0, 0, 0, 12, 12, 0)]


def mart(spark, **net):
    events = [Event(f"{s}{i}", datetime(2026, 6, i + 1), s, signed_amount=Decimal(x)) for s, xs in net.items() for i, x in enumerate(xs)]
    return balances.balances_from_staged(typed(spark, events))


def test_the_history_gives_back_every_run(spark, scratch):
    runs = [mart(spark, A=[1, 2], B=[5]), mart(spark, A=[1, 3], C=[7]), mart(spark, A=[1, 2], B=[5], C=[7]), mart(spark)]
    history = BalanceHistory(spark, f"{scratch}/history")
    for run, published in enumerate(runs):
        history.record(run, published)
        history.record(run, published)
        with pytest.raises(ValueError, match="recorded already"):
            history.record(run - 1, published)
    states = history.states().collect()
    for run, published in enumerate(runs):
        want = sorted(map(tuple, published.collect()))
        assert sorted(map(tuple, history.mart(run).collect())) == want
        held = [r for r in states if r.first_run <= run and (r.last_run is None or r.last_run >= run)]
        assert sorted((r.dt, r.seller_id, r.inflow, r.outflow, r.net_change, r.running_balance) for r in held) == want
    a2 = sorted((r.first_run, r.last_run, int(r.net_change)) for r in states if (r.seller_id, r.dt) == ("A", date(2026, 6, 2)))
    assert a2 == [(0, 0, 2), (1, 1, 3), (2, 2, 2)]  # a value that comes back is a state of its own
    assert sum(r.seller_id == "A" and r.dt.day == 1 for r in states) == 1


def files(spark, root):
    return {f"{d}/{x}/{f}" for d in folder_names(spark, root) if "=" in d for x in folder_names(spark, f"{root}/{d}")
            for f in folder_names(spark, f"{root}/{d}/{x}")}


def test_compaction_changes_files_but_no_rows(spark, scratch, monkeypatch):
    path = f"{scratch}/raw"
    days = [None, datetime(2026, 6, 1, 9), datetime(2026, 6, 2, 9)]
    for i in range(3):
        raw_table.write_raw(raw(spark, [Event("same", at, f"K{3 - i}") for at in days] * 2), path)
    raw_table.write_raw(raw(spark, [Event("alone", datetime(2026, 6, 3))]), path)

    def rows():
        return sorted(map(repr, raw_table.read_raw(spark, path).collect()))

    before, switch = rows(), raw_table.switch_day

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(compaction, "switch_day", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, path)
    assert rows() == before

    def arrive_then_stop(spark, root, swap, day, merged):
        # A load arrives while the days are merged, and the job stops between the two renames.
        raw_table.write_raw(raw(spark, [Event("late", datetime(2026, 6, 1, 10))]), path)
        with monkeypatch.context() as m:
            m.setattr(storage, "rename", lambda s, a, b, go=storage.rename: stop() if "/new/" in a else go(s, a, b))
            switch(spark, root, swap, day, merged)

    with monkeypatch.context() as m:
        m.setattr(compaction, "switch_day", arrive_then_stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, path)
    report = {str(r.event_date): r.files_after for r in compaction.compact(spark, path).collect()}
    assert report == {"None": 1, "2026-06-01": 1, "2026-06-02": 1, "2026-06-03": 1}
    after = rows()
    assert len(after) == len(before) + 1 and set(before) <= set(after)
    stored = files(spark, path)
    assert {r.files_before for r in compaction.compact(spark, path).collect()} == {1}
    assert (files(spark, path), rows()) == (stored, after)
    one_day = raw_table.raw_day(spark, path, date(2026, 6, 1)).collect()
    assert [r.seller_id for r in one_day] == sorted(r.seller_id for r in one_day)


def test_a_busy_sellers_money_is_settled_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(payables, "MARKS_PER_RANGE", 20)
    start, coalesced = datetime(2026, 6, 1), "spark.sql.adaptive.coalescePartitions.enabled"
    events = [Event(f"e{i:04}", start + timedelta(hours=i), signed_amount=Decimal(-10 if i % 3 else 20)) for i in range(600)]
    spark.conf.set(coalesced, "false")
    try:
        tasks = [r["count"] for r in payables.payout_settlement(typed(spark, events)).groupBy(
            F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(coalesced)
    assert max(tasks) < sum(tasks) / 2
