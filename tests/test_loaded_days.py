"""Balances and their history while days of the raw table are replaced."""

import datetime as dt
import glob
import random

import pytest

from ledgerline.operators import balances
from ledgerline.sources import raw_table
from ledgerline.sources.history_table import BalanceHistory
from ledgerline.sources.loaded_days import LoadedDays
from tests.rows import raw, typed
from tests.test_kept_rows import some_events


@pytest.mark.parametrize("seed", [3, 4])
def test_each_load_is_followed_without_reading_other_days(spark, scratch, seed):
    rng = random.Random(seed)
    events, delivered = some_events(rng, 50), some_events(rng, 50)
    days = [dt.date(2026, 6, 1), dt.date(2026, 6, 2)]
    path, history = f"{scratch}/raw", BalanceHistory(spark, f"{scratch}/history")
    raw_table.write_raw(raw(spark, events), path)
    file = raw_table.stage_by_day(typed(spark, delivered), f"{scratch}/file")
    loading = LoadedDays(spark, path, file, days[0], days[-1], f"{scratch}/flows")
    for other in glob.glob(f"{path}/event_date=*/*/*.parquet"):
        if "event_date=2026-06" not in other:
            with open(other, "wb") as f:
                f.write(b"made up for the test: no reader gets past this")

    def day(event):
        return event.event_ts and event.event_ts.date()

    history.record(0, loading.balances())
    want = {0: events}
    for run, ds in enumerate(days, 1):
        raw_table.replace_day(path, raw_table.staged_day(file, ds), ds)
        starts = loading.refresh()
        for _ in range(2):  # a rerun of the latest run adds nothing
            history.record(run, loading.balances(starts), starts)
        want[run] = [e for e in want[run - 1] if day(e) != ds] + [e for e in delivered if day(e) == ds]
    for run, held in want.items():
        assert sorted(history.mart(run).collect()) == sorted(balances.daily_balance(typed(spark, held)).collect())
