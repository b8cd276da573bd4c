import datetime as dt
from collections import defaultdict

from ledgerline.plans import payment_runs as PR
from ledgerline.sources import tables as TB
from tests import brute


def test_runs_equal_a_ledger_computed_at_each(spark, small_root):
    clog, dlog = ([tuple(r) for r in TB.read_table(spark, small_root, t).collect()] for t in (TB.COURIER_LOG, TB.DELIVERY_LOG))
    dim = brute.load_couriers(clog)
    _, blocker = brute.load_facts(dlog, dim)
    accepted = [r for r in dlog if blocker is None or r[0] < blocker]
    paid, expect = defaultdict(int), {}
    for i in range(19):
        run = dt.date(2025 + (1 + i) // 12, (1 + i) % 12 + 1, 1)
        known, _ = brute.load_facts([r for r in accepted if r[2] < dt.datetime.combine(run, dt.time())], dim)
        owed = defaultdict(int)
        for (courier, year, month), row in brute.ledger_monthly(known, dim).items():
            if (year, month) < (run.year, run.month):
                owed[courier] += row["courier_reward_sum"]
        for courier in {*owed, *paid}:
            if owed[courier] or paid[courier]:
                now = max(0, owed[courier] - paid[courier])
                expect[run, courier] = (owed[courier], paid[courier], now)
                paid[courier] += now
    got = {tuple(r)[:2]: tuple(r)[2:] for r in PR.courier_payment_runs(spark, small_root).collect()}
    assert got == expect
