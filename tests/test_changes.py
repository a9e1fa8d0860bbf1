"""The event table kept in step with its source, against a plain loop over the changes."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerline.schema import EVENT_COLUMNS
from ledgerline.streaming.changes import CHANGES, ChangedTable, apply_changes
from tests.rows import Event, typed

STORED = [Event("kept"), Event("late", datetime(2027, 1, 1)), Event(""), *(Event(f"e{i}") for i in range(30))]


def random_changes(seed):
    draw = random.Random(seed)
    changes = []
    for _ in range(300):
        at = datetime(2026, 6, 1) + timedelta(minutes=draw.randrange(60))
        event_id = draw.choice([None, "", "late", *(f"e{i}" for i in range(60))])
        seller = draw.choice([None, "K1", "K2"])
        # What a change says follows from its time, so that versions differ at equal times only by seller.
        changes.append((*Event(event_id, at, seller, amount=Decimal(at.minute)), at, at.minute % 3 == 0))
    return changes + [(*Event("e1"), None, True)]


def by_hand(changes):
    table, last = {e.event_id: tuple(e) for e in STORED}, {}
    for row in changes:
        event_id, seller, at, deleted = row[0], row[2], row[-2], row[-1]
        order = (at, seller is not None, seller or "")
        if event_id is None or at is None or (event_id in last and order <= last[event_id]):
            continue
        last[event_id] = order
        table[event_id] = None if deleted else row[:9]
    return sorted(r for r in table.values() if r)


def land(spark, rows, landing):
    spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(landing)


def started(spark, root):
    table = ChangedTable(spark, root)
    table.create(typed(spark, STORED))
    return table


def rows_of(table):
    df = table.read()
    assert df.columns == EVENT_COLUMNS
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed,batches", [(0, 1), (1, 4), (2, 7)])
def test_any_order_and_split_of_changes_gives_one_result(spark, scratch, seed, batches):
    changes = random_changes(seed)
    want = sorted(by_hand(changes), key=repr)
    shuffled = changes + changes[:50]
    random.Random(seed).shuffle(shuffled)
    table = started(spark, f"{scratch}/events")
    for i in range(batches):
        land(spark, shuffled[i::batches], f"{scratch}/landing")
    apply_changes(spark, f"{scratch}/landing", table, f"{scratch}/checkpoint", max_files_per_trigger=1)
    assert rows_of(table) == want


def test_a_stopped_stream_goes_on_with_the_same_result(spark, scratch, monkeypatch):
    changes = random_changes(3)
    table = started(spark, f"{scratch}/events")
    for i in range(3):
        land(spark, changes[i::3], f"{scratch}/landing")
    write = ChangedTable.write_batch

    def write_then_stop(self, batch, batch_id):
        write(self, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after writing, before the batch was recorded")

    def run():
        apply_changes(spark, f"{scratch}/landing", table, f"{scratch}/checkpoint", max_files_per_trigger=1)

    with monkeypatch.context() as m:
        m.setattr(ChangedTable, "write_batch", write_then_stop)
        with pytest.raises(Exception, match="stopped after writing"):
            run()
    run()
    assert rows_of(table) == sorted(by_hand(changes), key=repr)


def test_an_old_correction_revives_nothing_after_compaction(spark, scratch):
    noon = datetime(2026, 6, 1, 12)
    table = started(spark, f"{scratch}/events")
    land(spark, [(*Event("e1"), noon, True), (*Event("new"), noon, False)], f"{scratch}/landing")

    def run():
        apply_changes(spark, f"{scratch}/landing", table, f"{scratch}/checkpoint")
        return {r.event_id for r in table.read().collect()}

    before = run()
    assert "e1" not in before and "new" in before
    table.compact()
    table.compact()
    land(spark, [(*Event("e1"), noon - timedelta(hours=1), False)], f"{scratch}/landing")
    assert run() == before
