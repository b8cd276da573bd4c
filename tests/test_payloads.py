from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import payloads as P
from ledgerline.sources import tables as TB
from tests import brute
from tests.helpers import log_df


def _couriers(spark, texts):
    df = log_df(spark, list(enumerate(texts, start=1)))
    return {r["id"]: r for r in P.parse_couriers(df).collect()}


def test_courier_payload_forms(spark):
    rows = _couriers(spark, [
        "{'_id': 'a', 'name': 'Анна'}",
        "{'_id': 'b', 'name': \"O'Neil\"}",
        "{'_id': 'c', 'name': None}",
        '{"_id": "d"}',
        '{"_id": "e", "name": "Eve", "vehicle": "bike", "verified": true}',
        '{"_id": "f", "name": "Kal',
        '{"_id": "g", "name": 12}',
    ])
    assert (rows[1]["courier_name"], rows[1]["status"]) == ("Анна", "ok")
    assert (rows[2]["courier_name"], rows[2]["status"]) == ("O'Neil", "ok")
    assert rows[3]["status"] == "corrupt" and rows[3]["courier_id"] is None
    assert rows[4]["status"] == "missing" and rows[4]["courier_id"] == "d"
    assert rows[5]["status"] == "ok" and rows[5]["courier_name"] == "Eve"
    assert rows[6]["status"] == "corrupt"
    assert rows[7]["status"] == "invalid" and rows[7]["courier_name"] is None


def test_delivery_typing(spark):
    base = ('{"order_id": "o1", "order_ts": "2025-01-15 14:18:58.347012", "delivery_id": "d%d", '
            '"courier_id": "c1", "delivery_ts": "2025-01-15 14:44:54", "rate": %s, '
            '"sum": %s, "tip_sum": 0}')
    cases = [("4", "1807.00"), ('"4"', '"1478.90"'), ("3.5", "1.5"), ("4.5", "2"), ("4.6", "3"),
             ("0", "1"), ('"x"', "1"), ("6", "12345678901234.12345")]
    texts = [base % (i, r, s) for i, (r, s) in enumerate(cases)]
    df = log_df(spark, list(enumerate(texts, start=1)))
    got = {r["id"]: r for r in P.parse_deliveries(df).collect()}
    assert [got[i]["rate"] for i in range(1, 9)] == [4, 4, 4, 4, 5, 0, None, 6]
    assert got[1]["sum"] == Decimal("1807.00000")
    assert got[2]["sum"] == Decimal("1478.90000")
    assert got[8]["sum"] == Decimal("12345678901234.12345")
    assert [got[i]["status"] for i in range(1, 9)] == ["ok"] * 5 + ["invalid", "invalid", "ok"]
    assert str(got[1]["order_ts"]) == "2025-01-15 14:18:58.347012"


def test_quote_fix_repairs_and_breaks(spark):
    df = log_df(spark, [(1, "{'a': 'x'}"), (2, "{'a': \"O'Neil\"}"), (3, "{'a': None}"),
                        (4, '{"a": "ok"}')])
    rows = {r["id"]: r for r in df.select(
        "id", P.strict_json_object(F.col("object_value")).alias("before"),
        P.strict_json_object(P.normalize_quotes(F.col("object_value"))).alias("after")).collect()}
    assert (rows[1]["before"], rows[1]["after"]) == (False, True)
    assert (rows[2]["before"], rows[2]["after"]) == (False, False)
    assert (rows[3]["before"], rows[3]["after"]) == (False, False)
    assert (rows[4]["before"], rows[4]["after"]) == (True, True)


def test_parsing_matches_plain_python_on_real_logs(spark, small_root):
    for name, parse, brute_parse in ((TB.COURIER_LOG, P.parse_couriers, brute.parse_courier),
                                     (TB.DELIVERY_LOG, P.parse_deliveries, brute.parse_delivery)):
        log = TB.read_table(spark, small_root, name)
        got = {r["id"]: r for r in parse(log).collect()}
        for r in log.collect():
            expect = brute_parse(r["object_value"])
            assert got[r["id"]]["status"] == expect[0], (r["id"], r["object_value"])
            if name == TB.DELIVERY_LOG:
                for k, v in expect[1].items():
                    assert got[r["id"]][k] == v, (r["id"], k)
            else:
                assert got[r["id"]]["courier_id"] == expect[1]
                assert got[r["id"]]["courier_name"] == expect[2]


GOOD = {"order_id": "o", "order_ts": "2025-01-15 10:00:00", "delivery_id": "d", "courier_id": "c",
        "address": "a", "delivery_ts": "2025-01-15 10:30:00.123456", "rate": 5, "sum": 10, "tip_sum": 1}


def _status_of(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, "id long, object_value string").withColumn(
        "update_ts", F.lit("2025-02-01 00:00:00").cast("timestamp_ntz"))
    return [r["status"] for r in P.parse_deliveries(log).orderBy("id").collect()]


def test_only_the_stated_timestamp_form_is_valid(spark):
    import json
    # deliberately odd timestamps, made up for this test
    odd = ["2025", "2025-01-15", "2025-01-15T10:00:00Z", "2025-01-15 10:00:00+03:00", "2025-01-15 10:00:00.12"]
    texts = [json.dumps(GOOD)] + [json.dumps(GOOD | {"order_ts": t}) for t in odd]
    assert _status_of(spark, texts) == ["ok"] + ["invalid"] * len(odd)


def test_text_around_the_object_makes_it_unreadable(spark):
    import json
    good = json.dumps(GOOD)
    # deliberately corrupted payloads, made up for this test
    texts = [good + " xyz", good + "," + good, good[:-1], "", good + "]", " " + good + " ", str(GOOD)]
    assert _status_of(spark, texts) == ["corrupt"] * 5 + ["ok"] * 2


def test_filtered_parse_reads_each_payload_once(spark):
    log = spark.createDataFrame([], "id long, object_value string, update_ts timestamp_ntz")
    plan = P.parse_deliveries(log).where("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_each_field_is_typed_once(spark):
    log = spark.createDataFrame([], "id long, object_value string, update_ts timestamp_ntz")
    plan = P.parse_deliveries(log).where("valid")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("variant_get(") == len(P.DELIVERY_REQUIRED)


def test_ratings_are_rounded_once(spark):
    import json
    # made-up ratings beside the borders
    rates = {"5.4999999": 5, "4.5000001": 5, "4.5": 4, "5.5": 6, '"3.50000000001"': 4}
    texts = [json.dumps(GOOD).replace('"rate": 5', f'"rate": {r}') for r in rates]
    got = P.parse_deliveries(log_df(spark, list(enumerate(texts)))).orderBy("id").collect()
    assert [r["rate"] for r in got] == list(rates.values())


def test_numbers_that_are_not_json_make_a_payload_unreadable(spark):
    texts = ['{"_id": "a", "name": "b", "x": %s}' % x for x in ("NaN", "Infinity", "-INF", "1")]
    got = P.parse_couriers(log_df(spark, list(enumerate(texts)))).orderBy("id").collect()
    assert [r["status"] for r in got] == ["corrupt"] * 3 + ["ok"]
