"""Fact reports against plain-Python versions on the sf0.001 logs."""

import collections
import datetime as dt
import math

import pytest

from ledgerline.plans import delivery_reports as DR
from ledgerline.plans import fact_reports as FR
from ledgerline.plans import ledger_jobs as LJ
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.sources import tables as TB
from tests import brute


@pytest.fixture(scope="module")
def facts(spark, small_root):
    c = [tuple(r) for r in TB.read_table(spark, small_root, TB.COURIER_LOG).collect()]
    d = [tuple(r) for r in TB.read_table(spark, small_root, TB.DELIVERY_LOG).collect()]
    dim = brute.load_couriers(c)
    f, blocker = brute.load_facts(d, dim)
    return list(f.values()), dim, d, blocker


def _minutes(f):
    return (f["delivery_ts"] - f["order_ts"]) / dt.timedelta(minutes=1)


def test_daily_volume_and_ratings(spark, small_root, facts):
    fs = facts[0]
    by_day = collections.defaultdict(list)
    for f in fs:
        by_day[f["order_ts"].date()].append(f)
    got = {r["order_date"]: r for r in DR.daily_delivery_volume(spark, small_root).collect()}
    assert set(got) == set(by_day)
    for d, rows in by_day.items():
        g = got[d]
        assert g["deliveries"] == len(rows)
        assert g["couriers"] == len({f["courier_id"] for f in rows})
        assert g["total_sum"] == sum(f["sum"] for f in rows)
        assert g["tip_sum"] == sum(f["tip_sum"] for f in rows)
        assert math.isclose(g["avg_rate"], sum(f["rate"] for f in rows) / len(rows))
    dist = collections.Counter((f["order_ts"].year, f["order_ts"].month, f["rate"]) for f in fs)
    got = {(r[0], r[1], r[2]): r[3] for r in DR.rating_distribution_monthly(spark, small_root).collect()}
    assert got == dict(dist)


def test_duration_percentiles(spark, small_root, facts):
    groups = collections.defaultdict(list)
    for f in facts[0]:
        groups[(f["courier_id"], f["order_ts"].year, f["order_ts"].month)].append(_minutes(f))
    got = {(r[0], r[1], r[2]): r for r in DR.delivery_duration_stats(spark, small_root).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        g = got[k]
        assert g["deliveries"] == n
        assert math.isclose(g["p50_minutes"], vs[math.ceil(0.5 * n) - 1], abs_tol=1e-9)
        assert math.isclose(g["p90_minutes"], vs[math.ceil(0.9 * n) - 1], abs_tol=1e-9)
        assert math.isclose(g["max_minutes"], vs[-1], abs_tol=1e-9)


def test_sessions_rolling_cohorts_tenure(spark, small_root, facts):
    per = collections.defaultdict(list)
    for f in facts[0]:
        per[f["courier_id"]].append(f)
    sessions = {}
    for c, fs in per.items():
        fs.sort(key=lambda f: f["order_ts"])
        start, prev = None, None
        for f in fs:
            if prev is None or f["order_ts"] > prev + dt.timedelta(minutes=90):
                start = f["order_ts"]
                sessions[(c, start)] = [start, f["delivery_ts"], 0, 0]
            s = sessions[(c, start)]
            s[1] = max(s[1], f["delivery_ts"])
            s[2] += 1
            s[3] += f["sum"]
            prev = f["order_ts"]
    got = {(r[0], r[1]): [r[1], r[2], r[3], r[4]]
           for r in DR.courier_shift_sessions(spark, small_root).collect()}
    assert got == sessions

    days = collections.defaultdict(lambda: [0, 0, 0])
    for f in facts[0]:
        d = days[(f["courier_id"], f["order_ts"].date())]
        d[0] += 1
        d[1] += f["sum"]
        d[2] += f["tip_sum"]
    expect = {}
    for (c, day) in days:
        window = [days[(c, day - dt.timedelta(days=i))] for i in range(7)
                  if (c, day - dt.timedelta(days=i)) in days]
        expect[(c, day)] = (sum(w[0] for w in window), sum(w[1] for w in window),
                            sum(w[2] for w in window))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in DR.courier_rolling_7d(spark, small_root).collect()}
    assert got == expect

    months = collections.defaultdict(set)
    for f in facts[0]:
        months[f["courier_id"]].add(dt.date(f["order_ts"].year, f["order_ts"].month, 1))
    cohorts = collections.defaultdict(set)
    for c, ms in months.items():
        cohorts[min(ms)].add(c)
    expect = {}
    for cm, cs in cohorts.items():
        for c in cs:
            for m in months[c]:
                k = (cm, (m.year - cm.year) * 12 + m.month - cm.month)
                expect.setdefault(k, [len(cs), 0])[1] += 1
    got = {(r[0], r[1]): [r[2], r[3]] for r in DR.courier_cohort_retention(spark, small_root).collect()}
    assert got == expect

    got = {r[0]: tuple(r)[1:] for r in DR.courier_tenure(spark, small_root).collect()}
    assert got == {c: (min(ms), max(ms), len(ms), len(per[c])) for c, ms in months.items()}


def test_approximate_reports_stay_near_exact_values(spark, small_root, facts):
    days, months = collections.defaultdict(set), collections.defaultdict(list)
    for f in facts[0]:
        days[f["order_ts"].date()].add(f["courier_id"])
        months[(f["order_ts"].year, f["order_ts"].month)].append(_minutes(f))
    got = dict(map(tuple, DR.approx_active_couriers_daily(spark, small_root).collect()))
    assert set(got) == set(days)
    assert all(abs(got[d] - len(c)) <= max(1, 0.05 * len(c)) for d, c in days.items())
    rows = DR.approx_delivery_duration_quantiles(spark, small_root).collect()
    assert {(r[0], r[1]): r["deliveries"] for r in rows} == {k: len(v) for k, v in months.items()}
    for r in rows:
        exact = sorted(months[r[0], r[1]])
        for name, p in (("p50_minutes", 0.5), ("p90_minutes", 0.9), ("p99_minutes", 0.99)):
            assert math.isclose(r[name], exact[math.ceil(p * len(exact)) - 1], abs_tol=1e-6)


def test_busy_time_equals_a_sweep_over_each_month(spark, small_root, facts):
    months = collections.defaultdict(list)
    for f in facts[0]:
        months[(f["courier_id"], f["order_ts"].year, f["order_ts"].month)].append(f)
    reward = {tuple(r)[:3]: r["courier_reward_sum"] for r in LJ.monthly_ledger(spark, small_root).select(
        "courier_id", "settlement_year", "settlement_month", "courier_reward_sum").collect()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in LJ.courier_busy_time(spark, small_root).collect()}
    assert set(got) == set(months)
    for key, fs in months.items():
        spans = sorted((f["order_ts"], f["delivery_ts"]) for f in fs if f["delivery_ts"] > f["order_ts"])
        busy, until = dt.timedelta(0), dt.datetime.min
        for start, end in spans:
            busy += max(end - max(start, until), dt.timedelta(0))
            until = max(until, end)
        most = max((sum(a <= start < b for a, b in spans) for start, _ in spans), default=0)
        minutes = busy / dt.timedelta(minutes=1)
        assert math.isclose(got[key][0], minutes, abs_tol=1e-6)
        assert got[key][1] == most
        if minutes:
            assert math.isclose(got[key][2], float(reward[key]) / (minutes / 60), rel_tol=1e-9)
        else:
            assert got[key][2] is None


def test_busy_months_of_touching_overlapping_and_overnight_orders(spark):
    day = dt.datetime(2025, 1, 31)
    hours = [(9, 10), (10, 11), (10.5, 12), (23, 49), (50, 50), (60, 59)]
    rows = [("a", day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for a, b in hours[:4]]
    rows += [("b", day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for a, b in hours[4:]]
    facts = spark.createDataFrame(rows, "courier_id string, order_ts timestamp_ntz, delivery_ts timestamp_ntz")
    got = [tuple(r) for r in FR.courier_busy_months(facts).collect()]
    assert got == [("a", 2025, 1, (3 + 26) * 60.0, 2)]


def test_reports_read_stored_facts(spark, small_root, facts):
    stored = WJ.load_delivery_facts(spark, small_root)
    got = {r["rate"]: r["deliveries"] for r in FR.tip_rate_by_rating(stored).collect()}
    assert got == dict(collections.Counter(f["rate"] for f in facts[0]))
