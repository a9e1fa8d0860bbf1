"""Properties of staging and balances on generated ledgers, checked against a plain
Python computation of the same rules."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import balances, staging
from ledgerline.schema import EVENT_COLUMNS
from tests.rows import typed

IDS = st.sampled_from(["a", "b", "c", "", None])
SELLERS = st.sampled_from(["S1", "S2", "s1", "", " ", None])
TIMES = st.one_of(st.none(), st.integers(0, 4 * 24).map(
    lambda h: dt.datetime(2026, 6, 1) + dt.timedelta(hours=h)))
AMOUNTS = st.one_of(st.none(), st.integers(-500, 500).map(lambda c: Decimal(c) / 100))
ROWS = st.lists(st.tuples(IDS, TIMES, SELLERS, AMOUNTS), min_size=0, max_size=12)


def to_rows(spec):
    return [(i, t, s, "order", "USD", None if a is None else abs(a), a, "in", "checkout")
            for i, t, s, a in spec]


def brute_staged(rows):
    def key(r):
        rest = [(v is not None, v) for v in r[2:]]
        return (r[1],) + tuple(rest)

    kept = {}
    for r in rows:
        if r[2] in (None, "") or r[0] is None or r[1] is None:
            continue
        if r[0] not in kept or key(r) < key(kept[r[0]]):
            kept[r[0]] = r
    return kept


def brute_balances(rows):
    daily = {}
    for r in brute_staged(rows).values():
        k = (r[2], r[1].date())
        inflow, outflow, net = daily.get(k, (Decimal(0), Decimal(0), Decimal(0)))
        a = r[6]
        if a is not None:
            inflow += a if a > 0 else 0
            outflow += -a if a < 0 else 0
            net += a
        daily[k] = (inflow, outflow, net)
    out, running = {}, {}
    for (seller, day) in sorted(daily):
        inflow, outflow, net = daily[(seller, day)]
        running[seller] = running.get(seller, Decimal(0)) + net
        out[(day, seller)] = (inflow, outflow, net, running[seller])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.randoms(use_true_random=False))
def test_staging_and_balances_match_brute_force(spark, spec, rnd):
    rows = to_rows(spec)
    want_staged = brute_staged(rows)
    got_staged = {r["event_id"]: tuple(r) for r in staging.staged_events(typed(spark, rows)).collect()}
    assert got_staged == {k: tuple(v) for k, v in want_staged.items()}
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    got = {(r["dt"], r["seller_id"]): (r["inflow"], r["outflow"], r["net_change"],
                                        r["running_balance"])
           for r in balances.daily_balance(typed(spark, shuffled)).collect()}
    assert got == brute_balances(rows)
    assert list(staging.staged_events(typed(spark, rows)).columns) == EVENT_COLUMNS
