import pytest
from pyspark.sql import functions as F

from ledgerline.plans import compaction as CO
from ledgerline.plans import loads as L
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import Warehouse
from tests import brute
from tests.helpers import courier_json, log_df

KEYS = {TB.COURIER_LOG: lambda text: brute.parse_courier(text)[1], TB.DELIVERY_LOG: lambda text: brute.parse_delivery(text)[1]["delivery_id"]}


def test_unchanged_landings_go_and_a_reload_is_the_same(spark, small_root):
    expect = set()
    for name, key_of in KEYS.items():
        last = {}
        for row in sorted(TB.read_table(spark, small_root, name).collect()):
            key = key_of(row["object_value"])
            if key is None or last.get(key) != row["object_value"]:
                expect.add((name, *row))
            last[key] = row["object_value"]
    rows = CO.raw_log_compaction(spark, small_root).persist()
    assert {tuple(r) for r in rows.collect()} == expect

    couriers, deliveries = (rows.where(F.col("log_name") == name).drop("log_name") for name in KEYS)
    dim = L.load_couriers(couriers, L.empty(spark, L.COURIER_DIM_SCHEMA), -1).dimension
    facts = L.load_deliveries(deliveries, dim, None, -1)
    full = L.delivery_load_from(spark, small_root)
    assert {tuple(r)[1:] for r in facts.facts.collect()} == {tuple(r)[1:] for r in full.facts.collect()}
    assert facts.blocker == full.blocker


def test_values_that_return_stay_and_a_stop_loses_nothing(spark, monkeypatch):
    wh = Warehouse(spark, scratch_path(spark, "compaction"))
    # made-up records: a repeat, a value that returns, and repeated unreadable text
    texts = [courier_json("c1", "A"), courier_json("c1", "A"), courier_json("c1", "B"), courier_json("c1", "A"), "{", "{"]
    for table in (WJ.RAW_COURIERS, WJ.RAW_DELIVERIES):
        wh.append(table, log_df(spark, list(enumerate(texts))), "landed")

    def ids():
        return sorted(r["id"] for r in wh.read_log(WJ.RAW_COURIERS, WJ.RAW_SCHEMA).collect())

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "commit", stop)
        CO.compact_raw_logs(wh)
    assert ids() == [0, 1, 2, 3, 4, 5]
    for _ in range(2):
        CO.compact_raw_logs(wh)
        assert ids() == [0, 2, 3, 4, 5]
    wh.append(WJ.RAW_COURIERS, log_df(spark, [(9, "{}")]), "later")
    assert ids() == [0, 2, 3, 4, 5, 9]
