import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import checkpoints as C
from ledgerline.plans import loads as L
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from tests import brute
from tests.helpers import courier_json, delivery_json, log_df


def test_first_courier_record_wins_and_rerun_changes_nothing(spark):
    raw = log_df(spark, [(1, courier_json("c1", "Анна")), (2, courier_json("c2", "Boris")),
                         (3, courier_json("c1", "Anna"))])
    res = L.load_couriers(raw, L.empty(spark, L.COURIER_DIM_SCHEMA), -1)
    dim = {r["courier_id"]: r for r in res.dimension.collect()}
    assert dim["c1"]["courier_name"] == "Анна" and dim["c1"]["id"] == 1
    assert dim["c2"]["courier_name"] == "Boris"
    assert res.checkpoint == 3
    again = L.load_couriers(raw, res.dimension, res.checkpoint)
    assert sorted(again.dimension.collect()) == sorted(res.dimension.collect())
    assert again.checkpoint == 3


def test_gate_waits_for_unknown_courier_then_upserts(spark):
    dim1 = L.load_couriers(log_df(spark, [(1, courier_json("c1", "A"))]),
                           L.empty(spark, L.COURIER_DIM_SCHEMA), -1).dimension
    raw = log_df(spark, [(1, delivery_json("d1", "c1", "100")), (2, delivery_json("d1", "c1", "150")),
                         (3, delivery_json("d2", "c9", "200")), (4, delivery_json("d1", "c1", "175")),
                         (5, '{"delivery_id": "d3", "courier_id": "c1", "sum": 3')])
    first = L.load_deliveries(raw, dim1, L.empty(spark, L.FACT_SCHEMA), -1)
    facts = {r["delivery_id"]: r for r in first.facts.collect()}
    assert set(facts) == {"d1"} and str(facts["d1"]["sum"]) == "150.00000"
    assert (first.blocker.id, first.blocker.key, first.waiting_rows, first.checkpoint) == (3, "c9", 3, 2)
    again = L.load_deliveries(raw, dim1, first.facts, first.checkpoint)
    assert sorted(again.facts.collect()) == sorted(first.facts.collect())
    assert again.checkpoint == 2
    dim2 = L.load_couriers(log_df(spark, [(2, courier_json("c9", "Nine"))]), dim1, 1).dimension
    third = L.load_deliveries(raw, dim2, first.facts, first.checkpoint)
    facts = {r["delivery_id"]: r for r in third.facts.collect()}
    assert str(facts["d1"]["sum"]) == "175.00000" and facts["d1"]["id"] == facts["d1"]["id"]
    assert facts["d1"]["id"] == 1 and "d2" in facts and "d3" not in facts
    assert third.checkpoint == 5 and third.blocker.id is None
    assert [r["id"] for r in third.quarantine.collect()] == [5]


def test_facts_match_plain_python_on_real_logs(spark, small_root):
    clog = [tuple(r) for r in TB.read_table(spark, small_root, TB.COURIER_LOG).collect()]
    dlog = [tuple(r) for r in TB.read_table(spark, small_root, TB.DELIVERY_LOG).collect()]
    dim = brute.load_couriers(clog)
    expect, blocker = brute.load_facts(dlog, dim)
    res = L.delivery_load_from(spark, small_root)
    got = {r["delivery_id"]: r.asDict() for r in res.facts.collect()}
    assert res.blocker.id == blocker
    assert set(got) == set(expect)
    for k, f in expect.items():
        for c, v in f.items():
            assert got[k][c] == v, (k, c)
    got_dim = {r["courier_id"]: (r["id"], r["courier_name"], r["active_from"])
               for r in L.courier_dimension(spark, small_root).collect()}
    assert got_dim == dim


def test_incremental_runs_equal_one_full_load(spark, small_root):
    full = {r["delivery_id"]: r for r in WJ.load_delivery_facts(spark, small_root).collect()}
    runs = {r["delivery_id"]: r for r in WJ.incremental_backfill(spark, small_root, run_rows=200)
            .collect()}
    assert set(full) == set(runs)
    for k in full:
        assert full[k] == runs[k]


def test_checkpoints_follow_the_loads(spark, small_root):
    rows = {r["workflow_key"]: r["last_loaded_id"]
            for r in WJ.workflow_checkpoint_update(spark, small_root).collect()}
    clog = TB.read_table(spark, small_root, TB.COURIER_LOG)
    assert rows["couriers_raw_to_dds"] == clog.agg(F.max("id")).first()[0]
    gate = WJ.delivery_gate_report(spark, small_root).first()
    dlog = TB.read_table(spark, small_root, TB.DELIVERY_LOG)
    if gate["blocker_id"] is None:
        assert rows["deliveries_raw_to_dds"] == dlog.agg(F.max("id")).first()[0]
    else:
        below = dlog.where(F.col("id") < gate["blocker_id"]).agg(F.max("id")).first()[0]
        assert rows["deliveries_raw_to_dds"] == below


def test_change_feed_between_cutoffs(spark):
    # made-up rows: d1 corrected after the first cut-off, d2 new after it
    t = dt.datetime
    clog = log_df(spark, [(1, courier_json("c1", "A"), t(2025, 1, 1))])
    dlog = log_df(spark, [(1, delivery_json("d1", "c1", "100"), t(2025, 2, 1)),
                          (2, delivery_json("d1", "c1", "120"), t(2025, 3, 5)),
                          (3, delivery_json("d2", "c1", "50"), t(2025, 3, 6)),
                          (4, delivery_json("d3", "c1", "70"), t(2025, 2, 2))])
    def facts_at(cut):
        dim = L.load_couriers(clog.where(F.col("update_ts") < cut),
                              L.empty(spark, L.COURIER_DIM_SCHEMA), -1).dimension
        return {r["delivery_id"]: r for r in L.load_deliveries(
            dlog.where(F.col("update_ts") < cut), dim, L.empty(spark, L.FACT_SCHEMA), -1)
            .facts.collect()}
    a, b = facts_at(t(2025, 3, 1)), facts_at(t(2025, 4, 1))
    assert set(a) == {"d1", "d3"} and set(b) == {"d1", "d2", "d3"}
    assert str(b["d1"]["sum"]) == "120.00000" and b["d1"]["id"] == a["d1"]["id"]


def test_warehouse_commit_is_versioned(spark):
    from ledgerline.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch_path(spark, "wh-test"))
    assert wh.version() == 0
    wh.commit({"a": spark.range(3), "b": spark.range(2)}, meta={"k": 1})
    wh.commit({"a": spark.range(5)})
    assert wh.version() == 2 and wh.read("a").count() == 5 and wh.read("b").count() == 2
    assert wh.read("a", wh.manifest(1)).count() == 3 and wh.meta()["k"] == 1


def test_partition_replace_rewrites_only_touched_parts(spark):
    from ledgerline.sources.warehouse import PartReplace, Warehouse
    wh = Warehouse(spark, scratch_path(spark, "wh-parts"))
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, m string")
    wh.commit({}, parts={"t": PartReplace(df, F.col("m"), ["a", "b", "c"])})
    before = wh.manifest()["tables"]["t"]["parts"]
    change = spark.createDataFrame([(4, "b"), (5, "d")], "id bigint, m string")
    wh.commit({}, parts={"t": PartReplace(change, F.col("m"), ["a", "b", "d"])})
    after = wh.manifest()["tables"]["t"]["parts"]
    assert sorted(after) == ["b", "c", "d"] and after["c"] == before["c"]
    assert after["b"] != before["b"]
    assert sorted(r["id"] for r in wh.read("t").collect()) == [3, 4, 5]
    assert [r["id"] for r in wh.read_parts("t", ["b"]).collect()] == [4]


def test_checkpoint_upsert_keeps_other_settings(spark):
    import json
    from ledgerline.plans import checkpoints as C
    settings = spark.createDataFrame(
        [(1, "couriers_raw_to_dds", '{"last_loaded_id": -1}'),
         (3, "deliveries_api_to_raw", '{"page_limit": 50}')], C.SETTINGS_SCHEMA)
    out = {r["workflow_key"]: r for r in C.store_checkpoints(
        spark, settings, {"couriers_raw_to_dds": 12, "deliveries_raw_to_dds": 7}).collect()}
    assert json.loads(out["couriers_raw_to_dds"]["workflow_settings"]) == {"last_loaded_id": 12}
    assert out["couriers_raw_to_dds"]["id"] == 1
    assert out["deliveries_api_to_raw"]["workflow_settings"] == '{"page_limit": 50}'
    assert out["deliveries_raw_to_dds"]["id"] == 4
    assert C.read_checkpoint(C.store_checkpoints(spark, settings, {}), "deliveries_raw_to_dds") == -1


def test_a_log_keeps_every_run_once(spark):
    from ledgerline.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch_path(spark, "wh-log"))
    schema = spark.range(1).schema
    assert wh.read_log("log", schema).count() == 0
    for run, n in (("a", 2), ("b", 3), ("b", 3)):
        wh.append("log", spark.range(n), run)
    assert sorted(r["id"] for r in wh.read_log("log", schema).collect()) == [0, 0, 1, 1, 2]


def test_reading_again_never_makes_a_fact_older(spark):
    """A made-up order whose correction moved it out of the days that are read again."""
    root = scratch_path(spark, "look-back")
    as_of = dt.datetime(2026, 7, 1)
    clog = log_df(spark, [(1, courier_json("c1", "A"), dt.datetime(2026, 6, 1))])
    dlog = log_df(spark, [(1, delivery_json("d1", "c1", "100", order_ts="2026-06-28 10:00:00"), dt.datetime(2026, 6, 28)),
                          (2, delivery_json("d1", "c1", "999", order_ts="2026-06-01 10:00:00"), dt.datetime(2026, 6, 29))])
    settings = spark.createDataFrame([(1, "couriers_raw_to_dds", '{"last_loaded_id": -1}')],
                                     "id long, workflow_key string, workflow_settings string")
    for name, table in ((TB.COURIER_LOG, clog), (TB.DELIVERY_LOG, dlog), (TB.WORKFLOW_SETTINGS, settings)):
        table.write.parquet(TB.table_path(root, name))
    stored = []
    loader = WJ.WarehouseLoader
    class Watched(loader):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            stored.append(self)
    WJ.WarehouseLoader = Watched
    try:
        rows = WJ.lookback_reingest(spark, root, as_of).collect()
    finally:
        WJ.WarehouseLoader = loader
    assert [(r["delivery_id"], r["source_id"], int(r["sum"])) for r in rows] == [("d1", 1, 100)]
    assert [int(r["sum"]) for r in stored[0].facts().collect()] == [999]


def test_lookup_finds_stored_couriers_only(spark, small_root):
    dim = {r["courier_id"]: r["courier_name"] for r in L.courier_dimension(spark, small_root).collect()}
    first, last = dt.date(2025, 3, 1), dt.date(2025, 6, 30)
    named = set()
    for _, text, landed in TB.read_table(spark, small_root, TB.DELIVERY_LOG).collect():
        key = brute.parse_delivery(text)[1]["courier_id"]
        if first <= landed.date() <= last and key is not None:
            named.add(key)
    got = {tuple(r) for r in WJ.courier_lookup(spark, small_root, first, last).collect()}
    assert got == {(k, k in dim, dim.get(k)) for k in named}
    keys = spark.createDataFrame([("none such",), (next(iter(dim)),)], "courier_id string")
    assert {(r["found"], r["courier_name"]) for r in WJ.lookup_couriers(keys, L.courier_dimension(spark, small_root)).collect()} == {
        (False, None), (True, dim[next(iter(dim))])}


def test_backfill_runs_do_not_rewrite_stored_facts(spark, tmp_path, monkeypatch):
    # made-up rows: d0 is corrected in a later run, c9 is unknown, so that rows 8 and 9 wait
    t = dt.datetime(2025, 1, 1)
    clog = log_df(spark, [(1, courier_json("c1", "A"), t)])
    dlog = log_df(spark, [(i, delivery_json(f"d{i % 5}", "c9" if i == 8 else "c1", str(100 + i)), t) for i in range(10)])
    clog.write.parquet(str(tmp_path / "courier_log.parquet"))
    dlog.write.parquet(str(tmp_path / "delivery_log.parquet"))
    spark.createDataFrame([], C.SETTINGS_SCHEMA).write.parquet(str(tmp_path / "workflow_settings.parquet"))
    upserts, batches = [], []
    fact_days, load = WJ.WarehouseLoader.fact_days, L.load_deliveries
    monkeypatch.setattr(WJ.WarehouseLoader, "fact_days", lambda *a: upserts.append(1) or fact_days(*a))
    monkeypatch.setattr(L, "load_deliveries", lambda *a, **k: batches.append(load(*a, **k)) or batches[-1])
    rows = {r["delivery_id"]: (r["id"], int(r["sum"])) for r in WJ.incremental_backfill(spark, str(tmp_path), run_rows=3).collect()}
    assert rows == {"d0": (0, 105), "d1": (1, 106), "d2": (2, 107), "d3": (3, 103), "d4": (4, 104)}
    assert [(b.start, b.checkpoint) for b in batches] == [(-1, 2), (2, 5), (5, 7), (7, 7)]
    assert len(upserts) == 1
