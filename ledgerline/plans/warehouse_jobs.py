"""Warehouse jobs: land API pages, load the dimension and facts, keep checkpoints.

Every job reads its inputs from a folder of tables (``root``) and, where it
persists, commits into a :class:`~ledgerline.sources.warehouse.Warehouse`.  A
data table and the checkpoint that covers it are published in one commit, so the
checkpoint never runs ahead of the stored rows and a replay is harmless.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.functions import payloads as P
from ledgerline.operators import gate, merge
from ledgerline.plans import checkpoints as C
from ledgerline.plans import loads as L
from ledgerline.session import scratch_path
from ledgerline.sources import api_pages as A
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import PartReplace, Warehouse

DIM_COURIERS = "dm_couriers"
FCT_DELIVERIES = "fct_deliveries"
FACT_VERSIONS = "fct_delivery_versions"
SETTINGS = "srv_wf_settings"
COURIER_QUARANTINE = "courier_quarantine"
DELIVERY_QUARANTINE = "delivery_quarantine"
RAW_COURIERS = "raw_couriers"
RAW_DELIVERIES = "raw_deliveries"
STG_DELIVERIES = "stg_deliveries"
GATE_REPORT = "delivery_gate"



def fact_partition():
    """Facts are stored by day of order time: a run rewrites only the days its
    batch touches (today, plus the days of late and corrected deliveries), not the
    whole table."""
    return F.date_format("order_ts", "yyyy-MM-dd")


class WarehouseLoader:
    """Runs the raw-to-typed loads of one warehouse against a folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str, warehouse_root: str | None = None,
                 courier_log: DataFrame | None = None, delivery_log: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
        self.courier_log = (courier_log if courier_log is not None
                            else TB.read_log(spark, root, TB.COURIER_LOG))
        self.delivery_log = (delivery_log if delivery_log is not None
                             else TB.read_log(spark, root, TB.DELIVERY_LOG))

    def _table(self, name: str, schema) -> DataFrame:
        return self.wh.read(name) if self.wh.has(name) else L.empty(self.spark, schema)

    def settings(self) -> DataFrame:
        if self.wh.has(SETTINGS):
            return self.wh.read(SETTINGS)
        return TB.read_table(self.spark, self.root, TB.WORKFLOW_SETTINGS)

    def couriers(self) -> DataFrame:
        return self._table(DIM_COURIERS, L.COURIER_DIM_SCHEMA)

    def facts(self) -> DataFrame:
        return self.stored_facts().select(*L.FACT_SCHEMA.fieldNames())

    def stored_facts(self) -> DataFrame:
        """The facts with the log id of each row's values."""
        return self._table(FCT_DELIVERIES, L.STORED_FACT_SCHEMA)

    def run_couriers(self) -> L.CourierLoad:
        settings = self.settings()
        start = C.read_checkpoint(settings, C.COURIERS_WORKFLOW)
        res = L.load_couriers(self.courier_log, self.couriers(), start)
        tables = {DIM_COURIERS: res.dimension}
        if res.checkpoint != start:
            tables[SETTINGS] = C.store_checkpoints(self.spark, settings,
                                                   {C.COURIERS_WORKFLOW: res.checkpoint})
        self.wh.append(COURIER_QUARANTINE, res.quarantine, f"from-{start}")
        self.wh.commit(tables, meta={"couriers_checkpoint": res.checkpoint})
        return res

    def run_deliveries(self, also: Callable | None = None) -> L.DeliveryLoad:
        """One delivery run over all log rows above the checkpoint.

        ``also(load, facts_before, fact_days)`` may return further tables and metadata,
        which are committed together with the facts and their checkpoint.
        """
        self.merge_versions()
        return self._run_deliveries(self.delivery_log, also)

    def append_deliveries(self, raw: DataFrame) -> L.DeliveryLoad:
        """One delivery run over ``raw`` that adds its facts to a log of fact versions.

        Its cost depends on the rows of the run only, not on the facts stored before.  ``merge_versions``
        brings the versions of many such runs into the fact table at once.
        """
        return self._run_deliveries(raw, None, append=True)

    def merge_versions(self) -> None:
        """Upsert the versions that earlier runs appended into the fact table."""
        meta = self.wh.meta()
        after = meta.get("unmerged_after")
        if after is None:
            return
        # versions above the checkpoint are of a run that stopped before its commit
        rows = (self.wh.read_log(FACT_VERSIONS, L.STORED_FACT_SCHEMA)
                .where(F.col(L.VERSION).between(after + 1, meta["deliveries_checkpoint"])))
        values = [c for c in L.STORED_FACT_SCHEMA.fieldNames() if c not in ("id", "delivery_id")]
        # runs follow each other in the log, so the row of the latest run has the largest id
        batch = (merge.latest_by_key(rows, "delivery_id", "id", values)
                 .select(F.col("first_id").alias("id"), "delivery_id", *values))
        self.wh.commit({}, parts={FCT_DELIVERIES: self.fact_days(self.stored_facts(), batch)},
                       meta={"unmerged_after": None})

    def _run_deliveries(self, raw: DataFrame, also: Callable | None, append: bool = False) -> L.DeliveryLoad:
        settings = self.settings()
        start = C.read_checkpoint(settings, C.DELIVERIES_WORKFLOW)
        facts = None if append else self.stored_facts()
        res = L.load_deliveries(raw, self.couriers(), facts, start, persist=True)
        report = self.spark.createDataFrame(
            [(res.blocker.id, res.blocker.key, res.waiting_rows, res.checkpoint)],
            "blocker_id bigint, blocker_courier_id string, waiting_rows bigint, checkpoint bigint")
        tables = {GATE_REPORT: report}
        if res.checkpoint != start:
            tables[SETTINGS] = C.store_checkpoints(self.spark, settings,
                                                   {C.DELIVERIES_WORKFLOW: res.checkpoint})
        parts = {} if append else {FCT_DELIVERIES: self.fact_days(facts, res.batch)}
        meta = {"deliveries_checkpoint": res.checkpoint, "blocker_id": res.blocker.id,
                "waiting_rows": res.waiting_rows}
        try:
            if append:
                self.wh.append(FACT_VERSIONS, res.batch.select(*L.STORED_FACT_SCHEMA.fieldNames()), f"from-{start}")
                after = self.wh.meta().get("unmerged_after")
                meta["unmerged_after"] = start if after is None else after
            if also is not None:
                more_tables, more_meta = also(res, facts, parts[FCT_DELIVERIES])
                tables, meta = tables | more_tables, meta | more_meta
            self.wh.append(DELIVERY_QUARANTINE, res.quarantine, f"from-{start}")
            self.wh.commit(tables, parts=parts, meta=meta)
        finally:
            res.release()
        return res

    def fact_days(self, facts: DataFrame, batch: DataFrame) -> PartReplace:
        """The new content of the fact days a batch touches.

        Touched days are those of the batch's versions and those where its
        deliveries were stored before (a correction can move a delivery to
        another day).  Finding the latter reads only the key and time columns
        of the facts, semi-joined with the batch keys.  The day values (a few per
        run) are collected on the driver; only those days are read and rewritten.
        """
        keys = (batch.select("delivery_id"))
        before = facts.select("delivery_id", "order_ts").join(keys, "delivery_id", "left_semi")
        months = (batch.select(fact_partition().alias("m"))
                  .unionByName(before.select(fact_partition().alias("m"))).distinct())
        touched = sorted(r["m"] for r in months.collect())
        old = (self.wh.read_parts(FCT_DELIVERIES, touched) if self.wh.has(FCT_DELIVERIES)
               else L.empty(self.spark, L.STORED_FACT_SCHEMA))
        rows = merge.upsert_latest(old, batch, ["delivery_id"], version_col=L.VERSION)
        return PartReplace(rows, fact_partition(), touched)


# -- registered jobs -------------------------------------------------------------

def load_courier_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Load new couriers from the stored checkpoint; returns the stored dimension."""
    w = WarehouseLoader(spark, root)
    w.run_couriers()
    return w.couriers()


def load_delivery_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load couriers, then deliveries up to the blocker; returns the stored facts."""
    w = WarehouseLoader(spark, root)
    w.run_couriers()
    w.run_deliveries()
    return w.facts()


def courier_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Courier rows the dimension load set aside, with their reason."""
    w = WarehouseLoader(spark, root)
    w.run_couriers()
    return w.wh.read_log(COURIER_QUARANTINE, L.QUARANTINE_SCHEMA)


def delivery_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rows below the blocker that the fact load set aside, with their reason."""
    w = WarehouseLoader(spark, root)
    w.run_couriers()
    w.run_deliveries()
    return w.wh.read_log(DELIVERY_QUARANTINE, L.QUARANTINE_SCHEMA)


def workflow_checkpoint_update(spark: SparkSession, root: str) -> DataFrame:
    """The two load checkpoints stored after one courier run and one delivery run."""
    w = WarehouseLoader(spark, root)
    w.run_couriers()
    w.run_deliveries()
    return (C.last_loaded_ids(w.settings())
            .where(F.col("workflow_key").isin(C.COURIERS_WORKFLOW, C.DELIVERIES_WORKFLOW))
            .select("workflow_key", F.col("last_loaded_id").cast("long")))


def incremental_backfill(spark: SparkSession, root: str, run_rows: int = 100_000) -> DataFrame:
    """Load the delivery log in id-ordered runs of at most ``run_rows`` rows.

    The courier dimension is loaded in full first.  Each run stores its facts and
    then the checkpoint; runs repeat until one advances nothing.
    """
    w = WarehouseLoader(spark, root)
    w.run_couriers()
    start = C.read_checkpoint(w.settings(), C.DELIVERIES_WORKFLOW)
    for rows in log_runs(w.delivery_log.where(F.col("id") > F.lit(start)), run_rows):
        res = w.append_deliveries(rows)
        if res.blocker.id is not None and res.checkpoint != res.start:
            res = w.append_deliveries(rows)  # the next run starts with the row that waits
        if res.checkpoint == res.start:
            break
    w.merge_versions()
    return w.facts()


def log_runs(log: DataFrame, run_rows: int) -> Iterator[DataFrame]:
    """The rows of a log in id order, ``run_rows`` at a time; the last run is empty.

    The log is first stored in slices of neighbouring ids, so that a run reads only its own slices.
    """
    spark = log.sparkSession
    path = scratch_path(spark, "log-runs")
    slices = max(1, -(-log.count() // run_rows))
    (log.repartitionByRange(slices, "id").withColumn("slice", F.spark_partition_id())
     .write.partitionBy("slice").parquet(path))
    stored = spark.read.schema(T.StructType([*log.schema.fields, T.StructField("slice", T.IntegerType())])).parquet(path)
    sizes = {r["slice"]: r["count"] for r in stored.groupBy("slice").count().collect()}
    before = dict(zip(sorted(sizes), accumulate([0, *(sizes[s] for s in sorted(sizes))])))
    place = F.row_number().over(Window.partitionBy("slice").orderBy("id"))
    if before:
        earlier = spark.createDataFrame(list(before.items()), "slice int, before long")
        ends = (stored.select("slice", "id", place.alias("place")).join(F.broadcast(earlier), "slice")
                .where((F.col("before") + F.col("place")) % run_rows == 0).select("id", "slice"))
        low, first = None, min(before)
        for high, last in [*sorted(map(tuple, ends.collect())), (None, max(before))]:
            rows = stored.where(F.col("slice").between(first, last))
            rows = rows if low is None else rows.where(F.col("id") > low)
            rows = rows if high is None else rows.where(F.col("id") <= high)
            yield TB.spread(rows.drop("slice"))
            low, first = high, last
    yield stored.drop("slice").limit(0)


def resume_from_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Per raw-to-typed workflow: stored checkpoint and the raw rows pending beyond it."""
    settings = TB.read_table(spark, root, TB.WORKFLOW_SETTINGS)
    # the settings table holds one row per workflow: reading it on the driver is fine
    stored = {r["workflow_key"]: r["last_loaded_id"]
              for r in C.last_loaded_ids(settings).collect()}
    parts = []
    for key, table in ((C.COURIERS_WORKFLOW, TB.COURIER_LOG), (C.DELIVERIES_WORKFLOW, TB.DELIVERY_LOG)):
        if key not in stored:
            continue
        ckpt = stored[key]
        log = TB.read_table(spark, root, table).select("id")
        pending = log.where(F.col("id") > F.lit(ckpt)) if ckpt is not None else log.limit(0)
        parts.append(pending.agg(
            F.lit(key).alias("workflow_key"), F.lit(ckpt).cast("long").alias("checkpoint"),
            F.count(F.lit(1)).alias("pending_rows"),
            F.min("id").alias("first_pending_id"), F.max("id").alias("last_pending_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Where the delivery load stops over the whole log: blocker, waiting and passed rows."""
    couriers = L.courier_dimension(spark, root)
    log = TB.read_log(spark, root, TB.DELIVERY_LOG)
    blocker = gate.find_blocker(P.readable_courier_keys(log).where("readable"),
                                couriers, "courier_id")
    if blocker.id is None:
        counts = log.agg(F.lit(0).cast("long").alias("waiting_rows"),
                         F.count(F.lit(1)).alias("passed_rows"))
    else:
        counts = log.agg(F.count_if(F.col("id") >= blocker.id).alias("waiting_rows"),
                         F.count_if(F.col("id") < blocker.id).alias("passed_rows"))
    return counts.select(F.lit(blocker.id).cast("long").alias("blocker_id"),
                         F.lit(blocker.key).cast("string").alias("blocker_courier_id"),
                         "waiting_rows", "passed_rows")


def courier_lookup(spark: SparkSession, root: str,
                   landed_from: _dt.date = _dt.date(2026, 6, 24),
                   landed_to: _dt.date = _dt.date(2026, 6, 30)) -> DataFrame:
    """Look up the couriers named by deliveries landed in a date window."""
    log = TB.read_log(spark, root, TB.DELIVERY_LOG)
    # a range on the raw column (not on to_date) reaches the Parquet scan as a pushed filter
    start = _dt.datetime.combine(landed_from, _dt.time())
    end = _dt.datetime.combine(landed_to + _dt.timedelta(days=1), _dt.time())
    window = log.where((F.col("update_ts") >= F.lit(start)) & (F.col("update_ts") < F.lit(end)))
    keys = (P.readable_courier_keys(window).where("readable AND courier_id IS NOT NULL")
            .select("courier_id").distinct())
    return lookup_couriers(keys, L.courier_dimension(spark, root))


def lookup_couriers(keys: DataFrame, couriers: DataFrame) -> DataFrame:
    """``courier_id, found, courier_name`` for a table of keys (exact match)."""
    dim = (couriers.select("courier_id", "courier_name",
                                             F.lit(True).alias("__hit")))
    return keys.join(dim, "courier_id", "left").select(
        "courier_id", F.coalesce(F.col("__hit"), F.lit(False)).alias("found"), "courier_name")


LOOKBACK_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


def lookback_versions(log: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Latest valid landed version of each delivery ordered in ``[as_of - days, as_of)``."""
    landed = log.where(F.col("update_ts") < F.lit(as_of))
    parsed = P.parse_deliveries(landed).where("valid")
    start = as_of - _dt.timedelta(days=days)
    recent = parsed.where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(as_of)))
    value_cols = [c for c in P.FACT_FIELDS if c != "delivery_id"]
    latest = merge.latest_by_key(recent, "delivery_id", "id", value_cols)
    return latest.select("delivery_id", *value_cols, F.col("last_id").alias("source_id"))


def lookback_reingest(spark: SparkSession, root: str, as_of: _dt.datetime = LOOKBACK_AS_OF,
                      days: int = 7) -> DataFrame:
    """Re-read the last ``days`` days of orders and upsert them into the facts.

    The latest version within these days need not be the latest of all: a correction may have moved an
    order out of them.  So a stored fact only gives way to a later version.
    """
    w = WarehouseLoader(spark, root)
    # rows landed later would be newer than what is read again here
    w.courier_log = w.courier_log.where(F.col("update_ts") < F.lit(as_of))
    w.delivery_log = w.delivery_log.where(F.col("update_ts") < F.lit(as_of))
    w.run_couriers()
    w.run_deliveries()
    reread = lookback_versions(w.delivery_log, as_of, days)
    batch = reread.select(F.col("source_id").alias("id"), "delivery_id",
                          *[c for c in P.FACT_FIELDS if c != "delivery_id"], F.col("source_id").alias(L.VERSION))
    w.wh.commit({}, parts={FCT_DELIVERIES: w.fact_days(w.facts(), batch)})
    return reread


def facts_landed_before(spark: SparkSession, root: str, cutoff: _dt.datetime) -> DataFrame:
    """The facts as a load would have built them from rows landed before ``cutoff``."""
    settings = TB.read_table(spark, root, TB.WORKFLOW_SETTINGS)
    clog = TB.read_log(spark, root, TB.COURIER_LOG).where(F.col("update_ts") < F.lit(cutoff))
    dlog = TB.read_log(spark, root, TB.DELIVERY_LOG).where(F.col("update_ts") < F.lit(cutoff))
    dim = L.load_couriers(clog, L.empty(spark, L.COURIER_DIM_SCHEMA),
                          C.read_checkpoint(settings, C.COURIERS_WORKFLOW)).dimension
    return L.load_deliveries(dlog, dim, None,
                             C.read_checkpoint(settings, C.DELIVERIES_WORKFLOW)).facts


CHANGE_T1 = _dt.datetime(2026, 3, 1, 0, 0, 0)
CHANGE_T2 = _dt.datetime(2026, 4, 1, 0, 0, 0)


def fact_changes_between(spark: SparkSession, root: str, t1: _dt.datetime = CHANGE_T1,
                         t2: _dt.datetime = CHANGE_T2) -> DataFrame:
    """Change feed of the facts between two landing cut-offs: inserts and updates."""
    old = facts_landed_before(spark, root, t1).alias("o")
    new = facts_landed_before(spark, root, t2).alias("n")
    j = old.join(new, "delivery_id", "full_outer")
    compared = [c for c in P.FACT_FIELDS if c != "delivery_id"]
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    in_old, in_new = F.col("o.id").isNotNull(), F.col("n.id").isNotNull()
    change = F.when(~in_old & in_new, F.lit("insert")).when(in_old & in_new & differs,
                                                            F.lit("update"))
    return (j.select("delivery_id", change.alias("change"),
                     F.col("o.sum").alias("old_sum"), F.col("n.sum").alias("new_sum"),
                     F.col("o.tip_sum").alias("old_tip_sum"), F.col("n.tip_sum").alias("new_tip_sum"),
                     F.col("o.rate").alias("old_rate"), F.col("n.rate").alias("new_rate"))
            .where(F.col("change").isNotNull()))


# -- landing -------------------------------------------------------------------

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("object_value", T.StringType()),
    T.StructField("update_ts", T.TimestampNTZType()),
])


def last_id(log: DataFrame) -> int:
    """The largest id of a raw log, 0 if it is empty."""
    return log.agg(F.max("id")).first()[0] or 0


def land_pages(wh: Warehouse, pages: DataFrame, endpoint: str, table: str) -> None:
    """Append the records of ``pages`` to raw log ``table``; ids continue the log."""
    start = last_id(wh.read_log(table, RAW_SCHEMA))
    wh.append(table, A.land_records(pages, endpoint, start_id=start), f"after-{start}")


def _land(spark: SparkSession, root: str, endpoint: str, table: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    land_pages(wh, TB.read_table(spark, root, TB.API_PAGES), endpoint, table)
    return wh.read_log(table, RAW_SCHEMA)


def land_courier_pages(spark: SparkSession, root: str) -> DataFrame:
    """Append every record of successful ``/couriers`` pages to the raw courier log."""
    return _land(spark, root, A.COURIERS_ENDPOINT, RAW_COURIERS)


def land_delivery_pages(spark: SparkSession, root: str) -> DataFrame:
    """Append every record of successful ``/deliveries`` pages to the raw delivery log."""
    return _land(spark, root, A.DELIVERIES_ENDPOINT, RAW_DELIVERIES)


def land_typed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Append typed delivery records of successful pages to the typed staging table."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    rows = A.typed_records(TB.read_table(spark, root, TB.API_PAGES))
    wh.append(STG_DELIVERIES, rows, uuid.uuid4().hex)
    return wh.read_log(STG_DELIVERIES, rows.schema)


def _staged_day(ts: str = "order_ts") -> Column:
    return F.coalesce(F.to_date(ts).cast("string"), F.lit("none"))


def reload_typed_range(spark: SparkSession, target: DataFrame, pages: DataFrame,
                       start: _dt.date, end: _dt.date) -> DataFrame:
    """Replace staged deliveries ordered in ``[start, end]`` by a fresh fetch of the range.

    Staged deliveries are stored by day, and only the days of the range are written.  They are
    published together once all are written, so a failed fetch leaves the table as it was.
    """
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.commit({}, parts={STG_DELIVERIES: PartReplace(target, _staged_day(), [])})
    days = [str(start + _dt.timedelta(days=d)) for d in range((end - start).days + 1)]
    batch = A.typed_records(pages).where(merge.in_date_range(F.col("order_ts"), start, end))
    wh.commit({}, parts={STG_DELIVERIES: PartReplace(batch.select(*target.columns), _staged_day(), days)})
    return wh.read(STG_DELIVERIES)


# Reference SQL (DuckDB dialect) for the checkpoint report; tests compare it with
# ``resume_from_checkpoint``.
RESUME_FROM_CHECKPOINT_SQL = """
WITH ck AS (
  SELECT workflow_key, CAST(json_extract(workflow_settings, '$.last_loaded_id') AS BIGINT) AS checkpoint
  FROM workflow_settings WHERE workflow_key IN ('couriers_raw_to_dds', 'deliveries_raw_to_dds'))
SELECT ck.workflow_key, ck.checkpoint,
       count(l.id) AS pending_rows, min(l.id) AS first_pending_id, max(l.id) AS last_pending_id
FROM ck LEFT JOIN (
  SELECT 'couriers_raw_to_dds' AS workflow_key, id FROM courier_log
  UNION ALL SELECT 'deliveries_raw_to_dds', id FROM delivery_log) l
  ON l.workflow_key = ck.workflow_key AND l.id > ck.checkpoint
GROUP BY ck.workflow_key, ck.checkpoint
"""
