import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge, quality as Q, stats
from ledgerline.plans import restaurant_jobs as RJ


def test_range_reload_replaces_only_the_range(spark):
    sch = "k string, ts timestamp_ntz, v int"
    d = lambda day, h=10: dt.datetime(2023, 6, day, h)
    target = spark.createDataFrame([("a", d(1), 1), ("b", d(2), 1), ("c", d(3), 1), ("e", d(4), 1),
                                    ("n", None, 1)], sch)
    batch = spark.createDataFrame([("b2", d(2, 23), 2), ("x", d(5), 2)], sch)
    once = merge.reload_date_range(target, batch, "ts", dt.date(2023, 6, 2), dt.date(2023, 6, 3))
    got = sorted(r["k"] for r in once.collect())
    assert got == ["a", "b2", "e", "n"]
    twice = merge.reload_date_range(once, batch, "ts", dt.date(2023, 6, 2), dt.date(2023, 6, 3))
    assert sorted(twice.collect()) == sorted(once.collect())


def test_settlement_merge_keeps_stored_names_and_rows(spark):
    cols = ("restaurant_id bigint, restaurant_name string, settlement_date date, orders_count int, "
            "orders_total_sum decimal(19,5), orders_bonus_payment_sum decimal(19,5), "
            "orders_bonus_granted_sum decimal(19,5), order_processing_fee decimal(19,5), "
            "restaurant_reward_sum decimal(19,5)")
    D = Decimal
    target = spark.createDataFrame(
        [(1, "Old", dt.date(2023, 6, 1), 1, D(1), D(1), D(1), D(1), D(1)),
         (1, "Old", dt.date(2023, 5, 1), 9, D(9), D(9), D(9), D(9), D(9))], cols)
    batch = spark.createDataFrame(
        [(1, "Alpha", dt.date(2023, 6, 1), 2, D(1200), D(230), D(50), D(300), D(670)),
         (2, "Beta", dt.date(2023, 6, 1), 1, D(5), D(0), D(0), D(1), D(4))], cols)
    got = {(r[0], r[2]): tuple(r) for r in RJ.merge_settlement(target, batch).collect()}
    assert got[(1, dt.date(2023, 6, 1))][1] == "Old" and got[(1, dt.date(2023, 6, 1))][3] == 2
    assert got[(1, dt.date(2023, 5, 1))][3] == 9
    assert got[(2, dt.date(2023, 6, 1))][1] == "Beta"
    again = RJ.merge_settlement(RJ.merge_settlement(target, batch), batch)
    assert sorted(again.collect()) == sorted(RJ.merge_settlement(target, batch).collect())


def test_upsert_keeps_surrogate_ids_and_real_nulls(spark):
    sch = "id bigint, k string, v string"
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], sch)
    b = spark.createDataFrame([(7, "a", None), (8, "c", "z")], sch)
    got = {r["k"]: (r["id"], r["v"]) for r in merge.upsert_latest(t, b, ["k"]).collect()}
    assert got == {"a": (1, None), "b": (2, "y"), "c": (8, "z")}


def test_constraint_violations(spark):
    sch = "id bigint, k string, rate int, name string, reward decimal(19,5)"
    df = spark.createDataFrame([(1, "d1", 0, "n", Decimal(1)), (2, "d2", 5, None, Decimal(1)),
                                (3, "d3", 5, "n", Decimal(1)), (4, "d3", 5, "n", Decimal(1)),
                                (5, "d5", 5, "n", Decimal(-1)), (6, "d6", 6, "n", Decimal(0))], sch)
    c = Q.Constraints(keys=("k",), not_null=("name",), positive=("rate",), non_negative=("reward",))
    rules = sorted((r["rule"], r["k"]) for r in Q.violations(df, c).collect())
    assert rules == [("non_negative:reward", "d5"), ("not_null:name", "d2"),
                     ("positive:rate", "d1"), ("unique", "d3")]
    assert Q.violating_row_count(df, c) == 5


def _pages(spark, sizes, limit=50, status=200):
    rows, pid, t0 = [], 1, dt.datetime(2026, 1, 1, 23, 59, 0)
    for seq, n in enumerate(sizes):
        off = 0
        while True:
            k = max(0, min(limit, n - off))
            body = "[" + ", ".join('{"_id": "s%d-%d", "name": "N"}' % (seq, off + i) for i in range(k)) + "]"
            rows.append((pid, "/couriers", "_id", "asc", limit, off, None, None,
                         t0 + dt.timedelta(seconds=pid * 17), status, body))
            pid += 1
            if k == 0:
                break
            off += limit
    return spark.createDataFrame(
        rows, "page_id bigint, endpoint string, sort_field string, sort_direction string, "
              "page_limit int, page_offset int, range_from timestamp_ntz, range_to timestamp_ntz, "
              "fetched_at timestamp_ntz, http_status int, body string")


def test_exact_percentiles_under_skew(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-5, 4_000_000_000)) for _ in range(3000)]
    rows += [("k%d" % (i % 7), rnd.randint(0, 10_000)) for i in range(200)] + [("one", 5)]
    df = spark.createDataFrame(rows, "key string, v long")
    got = {r["key"]: r for r in stats.exact_rank_values(df, ["key"], "v", {"p50": 0.5, "p90": 0.9})
           .collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    import math
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[k]["n"] == n
        assert got[k]["p50"] == vs[math.ceil(0.5 * n) - 1]
        assert got[k]["p90"] == vs[math.ceil(0.9 * n) - 1]


def test_sessions_match_a_sorted_scan(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for c in ("a", "b"):
        t = base
        for _ in range(300):
            t += dt.timedelta(minutes=rnd.choice([0, 5, 30, 89, 90, 91, 400, 1500]))
            rows.append((c, t))
    df = spark.createDataFrame(rows, "courier_id string, order_ts timestamp_ntz")
    got = {(r["courier_id"], r["order_ts"], r["session_start"])
           for r in stats.sessionize(df, "courier_id", "order_ts", 90).collect()}
    expect = set()
    for c in ("a", "b"):
        ts = sorted(t for k, t in rows if k == c)
        start, prev = None, None
        for t in ts:
            if prev is None or t > prev + dt.timedelta(minutes=90):
                start = t
            expect.add((c, t, start))
            prev = t
    assert got == expect


def test_durations_do_not_depend_on_the_time_zone(spark):
    from ledgerline.operators.stats import micros_between
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 01:45:00' AS a, TIMESTAMP_NTZ'2025-03-09 03:15:00.000001' AS b").select(
            micros_between(F.col("a"), F.col("b"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 90 * 60 * 1_000_000 + 1
