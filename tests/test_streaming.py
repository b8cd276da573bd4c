import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ledger_jobs as LJ
from ledgerline.plans import loads as L
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import refresh as SR


def _split(spark, root, name, folder, parts):
    """Write a log as ``parts`` files in id order, as a landing zone would receive it."""
    log = TB.read_table(spark, root, name)
    bounds = log.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("id") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:03d}"))


def test_stream_with_restarts_equals_batch_load(spark, small_root):
    base = scratch_path(spark, "stream-test")
    cdir, ddir = f"{base}/couriers", f"{base}/deliveries"
    _split(spark, small_root, TB.COURIER_LOG, cdir, 3)
    _split(spark, small_root, TB.DELIVERY_LOG, ddir, 4)
    wh_root = f"{base}/warehouse"

    def run():
        return SR.run_warehouse(spark, small_root, wh_root, courier_folder=cdir + "/*",
                                delivery_folder=ddir + "/*", files_per_trigger=1)

    run()
    wh = run()  # a restart finds nothing new and changes nothing
    streamed = {r["delivery_id"]: r for r in wh.read(WJ.FCT_DELIVERIES).drop(L.VERSION).collect()}
    batch = {r["delivery_id"]: r for r in L.delivery_facts(spark, small_root).collect()}
    assert set(streamed) == set(batch)
    for k, r in batch.items():
        assert r.asDict() == streamed[k].asDict()
    ledger = {tuple(r) for r in wh.read(SR.LEDGER_MONTHLY).collect()}
    expect = {tuple(r) for r in LJ.monthly_ledger(spark, small_root)
              .select(*[c for c in wh.read(SR.LEDGER_MONTHLY).columns]).collect()}
    assert ledger == expect


def test_replayed_batch_is_not_applied_twice(spark, small_root):
    wh_root = scratch_path(spark, "stream-replay")
    wh = Warehouse(spark, wh_root)
    rows = TB.read_table(spark, small_root, TB.DELIVERY_LOG)
    SR.hourly_batch(spark, wh, rows, 0)
    first = sorted(wh.read(SR.HOURLY).collect())
    SR.hourly_batch(spark, wh, rows, 0)
    SR.hourly_batch(spark, wh, rows, 1)  # same rows again: each delivery still counts once
    assert sorted(wh.read(SR.HOURLY).collect()) == first
    total = sum(r["deliveries"] for r in first)
    valid = (TB.read_table(spark, small_root, TB.DELIVERY_LOG))
    from ledgerline.functions import payloads as P
    assert total == P.parse_deliveries(valid).where("valid").select("delivery_id").distinct().count()


def test_stream_lifetime_ledger_equals_batch(spark, small_root):
    base = scratch_path(spark, "stream-life")
    cdir, ddir = f"{base}/couriers", f"{base}/deliveries"
    _split(spark, small_root, TB.COURIER_LOG, cdir, 2)
    _split(spark, small_root, TB.DELIVERY_LOG, ddir, 3)
    wh = SR.run_warehouse(spark, small_root, f"{base}/warehouse", courier_folder=cdir + "/*",
                          delivery_folder=ddir + "/*", files_per_trigger=1)
    got = {tuple(r) for r in wh.read(SR.LEDGER_LIFETIME).collect()}
    expect = {tuple(r) for r in LJ.lifetime_ledger(spark, small_root).collect()}
    assert got == expect


@pytest.mark.parametrize("stopped_at", [2, 4, 6])
def test_stream_stopped_within_a_trigger_loses_nothing(spark, small_root, monkeypatch, stopped_at):
    root = scratch_path(spark, "stream-stop")
    rows = None
    for name, log in (("courier", TB.COURIER_LOG), ("delivery", TB.DELIVERY_LOG)):
        part = TB.read_table(spark, small_root, log).withColumn("log", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    calls = []

    def stop_once(write):
        def run(*args, **kwargs):
            calls.append(1)
            if len(calls) == stopped_at:
                raise RuntimeError("stopped")
            return write(*args, **kwargs)
        return run

    for name in ("append", "commit"):
        monkeypatch.setattr(Warehouse, name, stop_once(getattr(Warehouse, name)))
    wh = Warehouse(spark, root)
    with pytest.raises(RuntimeError, match="stopped"):
        SR.warehouse_batch(spark, wh, rows, 0, small_root)
    SR.warehouse_batch(spark, wh, rows, 0, small_root)
    ledger = wh.read(SR.LEDGER_MONTHLY)
    expect = LJ.monthly_ledger(spark, small_root).select(*ledger.columns)
    assert {tuple(r) for r in ledger.collect()} == {tuple(r) for r in expect.collect()}


def test_streams_read_tables_stored_as_folders(spark, small_root):
    root = scratch_path(spark, "folder-tables")
    TB.read_table(spark, small_root, TB.COURIER_LOG).repartition(2).write.parquet(TB.table_path(root, TB.COURIER_LOG))
    got = SR.run_courier_dimension(spark, SR.table_glob(root, TB.COURIER_LOG), f"{root}/warehouse").read(WJ.DIM_COURIERS)
    assert {r["courier_id"] for r in got.collect()} == {
        r["courier_id"] for r in L.courier_dimension(spark, small_root).collect()}


def test_a_dead_writer_does_not_block_the_warehouse(spark):
    root = scratch_path(spark, "dead-writer")
    wh = Warehouse(spark, root)
    wh.commit({"t": spark.range(1)})
    wh._fs.create(wh._Path(f"{root}/_manifests/{2:012d}.json"), False).close()
    wh.commit({"t": spark.range(3)})
    assert wh.read("t").count() == 3


def test_a_stream_on_a_loaded_warehouse_gives_full_ledgers(spark, small_root):
    """Facts that batch jobs stored, before or between triggers, reach both ledgers."""
    logs = [TB.read_table(spark, small_root, t) for t in (TB.COURIER_LOG, TB.DELIVERY_LOG)]
    top = logs[1].agg(F.max("id")).first()[0]
    wh = Warehouse(spark, scratch_path(spark, "stream-loaded"))

    def load(share):
        loader = WJ.WarehouseLoader(spark, small_root, wh.root, *logs[:1], logs[1].where(F.col("id") <= top * share))
        loader.run_couriers()
        loader.run_deliveries()

    def trigger(batch, low, high):
        rows = logs[1].where(F.col("id").between(int(top * low) + 1, int(top * high))).withColumn("log", F.lit("delivery"))
        SR.warehouse_batch(spark, wh, rows, batch, small_root)

    load(0.3)
    trigger(0, 0.3, 0.5)
    load(0.8)
    trigger(1, 0.8, 1)
    for name, expect in ((SR.LEDGER_MONTHLY, LJ.monthly_ledger), (SR.LEDGER_LIFETIME, LJ.lifetime_ledger)):
        ledger = wh.read(name)
        assert {tuple(r) for r in ledger.collect()} == {
            tuple(r) for r in expect(spark, small_root).select(*ledger.columns).collect()}
