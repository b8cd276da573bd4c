import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import payouts as PO
from ledgerline.operators import quality as Q
from ledgerline.plans import loads as L
from ledgerline.plans import marts as M
from ledgerline.sources import tables as TB
from tests import brute

D = Decimal


def _facts(spark, rows):
    """rows: (delivery, courier, order_ts, rate, sum, tip) delivered 30 minutes later."""
    out = []
    for i, (d, c, ts, rate, s, tip) in enumerate(rows, start=1):
        t = dt.datetime.fromisoformat(ts)
        out.append((i, d, c, "o" + d, t, t + dt.timedelta(minutes=30), rate,
                    D(s).quantize(D("0.00001")), D(tip).quantize(D("0.00001"))))
    return spark.createDataFrame(out, L.FACT_SCHEMA)


def _couriers(spark, ids):
    t = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(i, c, c.upper(), t, t) for i, c in enumerate(ids)],
                                 L.COURIER_DIM_SCHEMA)


CASE_L = [("d1", "c1", "2023-05-31 23:59:59", 3, 1000, 100), ("d2", "c1", "2023-06-01 00:00:00", 5, 4000, 0),
          ("d3", "c1", "2023-06-01 00:00:00", 4, 1000, 60), ("d4", "c2", "2023-06-10 12:00:00", 2, 500, 20),
          ("d5", "c3", "2023-06-11 12:00:00", 5, 3000, 200), ("d6", "c4", "2023-06-12 12:00:00", 4, 2000, 0),
          ("d7", "c5", "2023-06-13 12:00:00", 5, 1000, 0), ("d8", "c5", "2023-06-14 12:00:00", 4, 3000, 40)]


def _table(df):
    return {(r["courier_id"], r["settlement_month"]):
            (r["orders_count"], r["orders_total_sum"], r["rate_avg"], r["order_processing_fee"],
             r["courier_order_sum"], r["courier_tips_sum"], r["courier_reward_sum"])
            for r in df.collect()}


def _row(n, total, avg, fee, pay, tips, reward):
    return (n, D(total).quantize(D("0.00001")), D(avg), D(fee).quantize(D("0.00001")),
            D(pay).quantize(D("0.00001")), D(tips).quantize(D("0.00001")),
            D(reward).quantize(D("0.00001")))


def test_monthly_ledger_hand_case(spark):
    got = _table(M.ledger_monthly(_facts(spark, CASE_L), _couriers(spark, ["c1", "c2", "c3", "c4", "c5", "c6"])))
    assert got == {
        ("c1", 5): _row(1, 1000, "3.0", 250, 100, 100, 195),
        ("c1", 6): _row(2, 5000, "4.5", 1250, 495, 60, 552),
        ("c2", 6): _row(1, 500, "2.0", 125, 100, 20, 119),
        ("c3", 6): _row(1, 3000, "5.0", 750, 300, 200, 490),
        ("c4", 6): _row(1, 2000, "4.0", 500, 150, 0, 150),
        ("c5", 6): _row(2, 4000, "4.5", 1000, 415, 40, 453),
    }


def test_lifetime_ledger_hand_case(spark):
    got = _table(M.ledger_lifetime(_facts(spark, CASE_L), _couriers(spark, ["c1", "c2", "c3", "c4", "c5"])))
    assert got[("c1", 5)] == got[("c1", 6)] == _row(3, 6000, "4.0", 1500, 420, 160, 551)
    assert got[("c2", 6)] == _row(1, 500, "2.0", 125, 100, 20, 114)
    assert got[("c3", 6)] == _row(1, 3000, "5.0", 750, 300, 200, 475)
    assert got[("c4", 6)] == _row(1, 2000, "4.0", 500, 140, 0, 133)
    assert got[("c5", 6)] == _row(2, 4000, "4.5", 1000, 320, 40, 342)


def test_tier_boundaries(spark):
    def one(rates, each):
        rows = [("d%d" % i, "c1", "2023-06-0%d 10:00:00" % (1 + i % 9), r, each, 0)
                for i, r in enumerate(rates)]
        f, c = _facts(spark, rows), _couriers(spark, ["c1"])
        return (M.ledger_monthly(f, c).first()["courier_order_sum"],
                M.ledger_lifetime(f, c).first()["courier_order_sum"])
    assert one([5] * 9 + [4], 1000) == (D("2000.00000"), None)
    assert one([5] * 7 + [4], 3000) == (D("1920.00000"), D("1920.00000"))
    assert one([4, 4, 4, 5], 1000) == (D("600.00000"), D("280.00000"))
    f, c = _facts(spark, [("d%d" % i, "c1", "2023-06-01 10:00:00", r, 1000, 0)
                          for i, r in enumerate([5] * 9 + [4])]), _couriers(spark, ["c1"])
    assert Q.violating_row_count(M.ledger_lifetime(f, c), M.LEDGER_CONSTRAINTS) == 1
    assert M.ledger_monthly(f, c).first()["rate_avg"] == D("4.9")


def test_settlement_hand_case(spark):
    versions = spark.createDataFrame(
        [(1, "r1", "Alpha", dt.datetime(2020, 1, 1), dt.datetime(2099, 12, 31)),
         (2, "r2", "Beta", dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1))],
        "id bigint, restaurant_id string, restaurant_name string, active_from timestamp_ntz, "
        "active_to timestamp_ntz")
    tps = spark.createDataFrame(
        [(1, dt.date(2023, 6, 1)), (2, dt.date(2023, 6, 1)), (3, dt.date(2023, 6, 2))],
        "id bigint, date date")
    orders = spark.createDataFrame(
        [(10, 1, 1, "CLOSED"), (11, 1, 2, "CLOSED"), (12, 1, 3, "CANCELLED"), (13, 2, 1, "CLOSED"),
         (14, 1, 3, "CLOSED")], "id bigint, restaurant_id bigint, timestamp_id bigint, order_status string")
    lines = spark.createDataFrame(
        [(10, D(600), D(50), D(30)), (10, D(400), D(0), D(20)), (11, D(200), D(180), D(0)),
         (12, D(999), D(0), D(0)), (13, D(500), D(0), D(25))],
        "order_id bigint, total_sum decimal(19,5), bonus_payment decimal(19,5), bonus_grant decimal(19,5)")
    got = [tuple(r) for r in M.restaurant_settlement(versions, orders, lines, tps,
                                                     dt.datetime(2024, 1, 1)).collect()]
    assert got == [(1, "Alpha", dt.date(2023, 6, 1), 2, D("1200.00000"), D("230.00000"),
                    D("50.00000"), D("300.00000"), D("670.00000"))]


def test_ledgers_match_plain_python_on_real_logs(spark, small_root):
    clog = [tuple(r) for r in TB.read_table(spark, small_root, TB.COURIER_LOG).collect()]
    dlog = [tuple(r) for r in TB.read_table(spark, small_root, TB.DELIVERY_LOG).collect()]
    dim = brute.load_couriers(clog)
    facts, _ = brute.load_facts(dlog, dim)
    cl = L.courier_load_from(spark, small_root)
    dl = L.delivery_load_from(spark, small_root, couriers=cl.dimension)
    for mart, expect in ((M.ledger_monthly, brute.ledger_monthly(facts, dim)),
                         (M.ledger_lifetime, brute.ledger_lifetime(facts, dim))):
        got = {(r["courier_id"], r["settlement_year"], r["settlement_month"]): r.asDict()
               for r in mart(dl.facts, cl.dimension).collect()}
        assert set(got) == set(expect)
        for k, row in expect.items():
            for c, v in row.items():
                assert got[k][c] == v, (mart.__name__, k, c)


def test_settlement_matches_plain_python_on_real_tables(spark, small_root):
    v = TB.read_table(spark, small_root, TB.RESTAURANT_VERSIONS)
    o = TB.read_table(spark, small_root, TB.ORDER_HEADS)
    ln = TB.read_table(spark, small_root, TB.ORDER_LINES)
    tp = TB.read_table(spark, small_root, TB.TIME_POINTS)
    expect = brute.settlement(
        [(r["id"], r["restaurant_name"], r["active_to"]) for r in v.collect()],
        [(r["id"], r["restaurant_id"], r["timestamp_id"], r["order_status"]) for r in o.collect()],
        [(r["order_id"], r["total_sum"], r["bonus_payment"], r["bonus_grant"]) for r in ln.collect()],
        {r["id"]: r["date"] for r in tp.collect()}, M.DEFAULT_AS_OF)
    got = {(r["restaurant_id"], r["restaurant_name"], r["settlement_date"]): r
           for r in M.restaurant_settlement(v, o, ln, tp).collect()}
    assert set(got) == set(expect)
    q = lambda d: None if d is None else D(d).quantize(D("0.00001"))
    for k, e in expect.items():
        g = got[k]
        assert g["orders_count"] == e["orders"]
        assert g["orders_total_sum"] == q(e["total"])
        assert g["orders_bonus_payment_sum"] == q(e["bp"])
        assert g["orders_bonus_granted_sum"] == q(e["bg"])
        assert g["order_processing_fee"] == q(e["fee"])
        assert g["restaurant_reward_sum"] == q(e["reward"])


def test_payout_statement_adds_up_to_the_ledger(spark):
    from ledgerline.plans import ledger_jobs as LJ
    from pyspark.sql import functions as F
    facts, couriers = _facts(spark, CASE_L), _couriers(spark, ["c1", "c2", "c3", "c4", "c5"])
    st = LJ.payout_statement(facts, couriers)
    assert st.count() == len(CASE_L)
    sums = {(r[0], r[2]): r[3] for r in st.groupBy(*M.LEDGER_KEYS)
            .agg(F.sum("order_payout").cast("decimal(19,5)")).collect()}
    ledger = {(r["courier_id"], r["settlement_month"]): r["courier_order_sum"]
              for r in M.ledger_monthly(facts, couriers).collect()}
    assert sums == ledger
    d2 = [r for r in st.collect() if r["delivery_id"] == "d2"][0]
    assert d2["tier_percent"] == 8 and d2["order_payout"] == D("320.00000")


def _fact_rows(spark, rows):
    return spark.createDataFrame(rows, "courier_id string, order_ts string, rate int, sum string, tip_sum string").select(
        "courier_id", F.col("order_ts").cast("timestamp_ntz").alias("order_ts"), "rate",
        F.col("sum").cast("decimal(19,5)").alias("sum"), F.col("tip_sum").cast("decimal(19,5)").alias("tip_sum"))


def test_mean_rating_of_a_very_large_group(spark):
    got = spark.sql("SELECT 8100004L AS s, 2000001L AS n").select(PO.rounded_rate_avg(F.col("s"), F.col("n"))).first()[0]
    assert float(got) == 4.0


def test_money_is_rounded_once(spark):
    facts = _fact_rows(spark, [("c", "2025-01-15 10:00:00", 3, "2000.00009", "0")])
    couriers = spark.createDataFrame([("c", "name")], "courier_id string, courier_name string")
    assert str(M.ledger_lifetime(facts, couriers).first()["courier_order_sum"]) == "100.00000"
    assert str(M.ledger_monthly(facts, couriers).first()["courier_reward_sum"]) == "100.00000"
