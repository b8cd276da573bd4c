import datetime as dt
from decimal import Decimal

from ledgerline.plans import adjustments as AD
from ledgerline.sources import tables as TB
from tests import brute


def _month_end(year, month):
    return dt.datetime(year + month // 12, month % 12 + 1, 1)


def _expected(clog, dlog):
    """Load the log once for each month, up to its end, and compare the ledgers."""
    dim = brute.load_couriers(clog)
    final, blocker = brute.load_facts(dlog, dim)
    accepted = [r for r in dlog if blocker is None or r[0] < blocker]
    versions = [f for status, f in (brute.parse_delivery(r[1]) for r in accepted) if status == "ok"]
    rewards = [{}, {k: v["courier_reward_sum"] for k, v in brute.ledger_monthly(final, dim).items()}]
    reasons = {}
    for ym in {(f["order_ts"].year, f["order_ts"].month) for f in versions}:
        known, _ = brute.load_facts([r for r in accepted if r[2] < _month_end(*ym)], dim)
        closed = {d: f for d, f in known.items() if (f["order_ts"].year, f["order_ts"].month) == ym}
        rewards[0] |= {k: v["courier_reward_sum"] for k, v in brute.ledger_monthly(closed, dim).items()}
        for d, f in final.items():
            if (f["order_ts"].year, f["order_ts"].month) == ym:
                late, corrected = reasons.setdefault((f["courier_id"], *ym), [0, 0])
                before = closed.get(d)
                if before is None or before["courier_id"] != f["courier_id"]:
                    late += 1
                elif any(before[c] != f[c] for c in ("rate", "sum", "tip_sum")):
                    corrected += 1
                reasons[(f["courier_id"], *ym)] = [late, corrected]
    out = {}
    for key in set(rewards[0]) | set(rewards[1]):
        closed, total = (r.get(key, 0) for r in rewards)
        if closed != total:
            out[key] = (closed, total, total - closed, *reasons.get(key, (0, 0)))
    return out


def test_adjustments_equal_one_load_per_month(spark, small_root):
    logs = [[tuple(r) for r in TB.read_table(spark, small_root, t).collect()] for t in (TB.COURIER_LOG, TB.DELIVERY_LOG)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in AD.courier_payout_adjustments(spark, small_root).collect()}
    assert got == _expected(*logs) and got


def test_versions_that_move_or_come_back(spark):
    """Made-up versions: moved to another month or courier, corrected in time and late, and repeated."""
    t = dt.datetime
    rows = [(1, "moved", "c1", t(2025, 1, 9), 5, 1000, t(2025, 1, 9)), (2, "moved", "c1", t(2025, 2, 9), 5, 1000, t(2025, 2, 1)),
            (3, "other", "c1", t(2025, 1, 9), 5, 3000, t(2025, 1, 9)), (4, "other", "c2", t(2025, 1, 9), 5, 3000, t(2025, 3, 1)),
            (5, "in time", "c3", t(2025, 1, 9), 5, 3000, t(2025, 1, 9)), (6, "in time", "c3", t(2025, 1, 9), 5, 5000, t(2025, 1, 31)),
            (7, "again", "c3", t(2025, 1, 9), 5, 2000, t(2025, 1, 9)), (8, "again", "c3", t(2025, 1, 9), 5, 2000, t(2025, 4, 1)),
            (9, "late", "c4", t(2025, 12, 31), 5, 2000, t(2026, 1, 1)), (10, "fixed", "c5", t(2025, 5, 1), 5, 2000, t(2025, 5, 2)),
            (11, "fixed", "c5", t(2025, 5, 1), 4, 2000, t(2025, 6, 2))]
    versions = spark.createDataFrame(
        [(*r[:5], Decimal(r[5]), Decimal(0), r[6]) for r in rows],
        "id long, delivery_id string, courier_id string, order_ts timestamp_ntz, rate int, sum decimal(19,5), tip_sum decimal(19,5), "
        "update_ts timestamp_ntz")
    names = spark.createDataFrame([("c1", "A")], "courier_id string, courier_name string")
    got = {tuple(r)[:3]: (int(r["closed_reward"]), int(r["final_reward"]), *tuple(r)[6:]) for r in AD.payout_adjustments(versions, names).collect()}
    assert got == {("c1", 2025, 1): (500, 0, 0, 0), ("c2", 2025, 1): (0, 300, 1, 0),
                   ("c4", 2025, 12): (0, 200, 1, 0), ("c5", 2025, 5): (200, 150, 0, 1)}
