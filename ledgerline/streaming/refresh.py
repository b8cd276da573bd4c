"""Structured Streaming refresh of the warehouse as raw rows arrive.

Raw logs are read with ``readStream`` (file source, one or more files per
trigger) and every micro-batch is applied with ``foreachBatch`` against the
warehouse store.  Each commit records the micro-batch id in the warehouse
manifest, so a batch that Spark replays after a crash is recognised and not
applied twice; Spark's own checkpoint (offsets and commits, kept in the shared
folder) restores stream progress on restart.

There is no watermark: late and corrected deliveries must always be applied,
and the state that grows is the warehouse tables themselves, not stream state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import payloads as P
from ledgerline.plans import loads as L
from ledgerline.plans import marts as M
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import PartReplace, Warehouse

LOG_SCHEMA = WJ.RAW_SCHEMA

LEDGER_MONTHLY = "dm_courier_ledger"
LEDGER_LIFETIME = "dm_courier_ledger_lifetime"
HOURLY = "agg_hourly_deliveries"
LATEST = "delivery_latest_versions"
MONTH_TOTALS = "agg_courier_months"


def table_glob(root: str, name: str) -> str:
    """A path that streams table ``name``, be it one file or a folder of part files.

    A file source takes a pattern but not the path of a single file.
    """
    return f"{root.rstrip('/')}/{name}.[p]arquet"


def log_stream(spark: SparkSession, folder: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """A raw log read as a stream from ``folder``, which may be a pattern."""
    r = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def _done(wh: Warehouse, stream: str, batch_id: int) -> bool:
    last = wh.meta().get(f"stream:{stream}")
    return last is not None and batch_id <= int(last)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# -- courier dimension ----------------------------------------------------------

def courier_dimension_batch(spark: SparkSession, wh: Warehouse, rows: DataFrame,
                            batch_id: int, stream: str = "couriers") -> None:
    """Apply one micro-batch of raw courier rows: first record wins, bad rows quarantined."""
    if _done(wh, stream, batch_id):
        return
    dim = wh.read(WJ.DIM_COURIERS) if wh.has(WJ.DIM_COURIERS) else L.empty(spark, L.COURIER_DIM_SCHEMA)
    res = L.load_couriers(rows, dim, -1)
    stored = int(wh.meta().get("couriers_checkpoint", -1))
    wh.append(WJ.COURIER_QUARANTINE, res.quarantine, f"batch-{batch_id}")
    wh.commit({WJ.DIM_COURIERS: res.dimension},
              meta={f"stream:{stream}": batch_id,
                    "couriers_checkpoint": max(stored, res.checkpoint)})


def run_courier_dimension(spark: SparkSession, folder: str, warehouse_root: str,
                          files_per_trigger: int | None = None) -> Warehouse:
    """Process every courier row available now; can be stopped and started again."""
    wh = Warehouse(spark, warehouse_root)
    _run(log_stream(spark, folder, files_per_trigger),
         lambda df, bid: courier_dimension_batch(spark, wh, df, bid),
         f"{warehouse_root}/_streams/couriers")
    return wh


def streaming_courier_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The courier dimension maintained from the raw courier stream."""
    wh = run_courier_dimension(spark, table_glob(root, TB.COURIER_LOG), scratch_path(spark, "warehouse"))
    return wh.read(WJ.DIM_COURIERS)


# -- hourly deliveries -----------------------------------------------------------

def _hour(ts: Column) -> Column:
    """The start of a local time's hour, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_batch(spark: SparkSession, wh: Warehouse, rows: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch to the per-hour counts, each delivery counted once.

    The latest valid version per delivery is kept in a table; only the hours that
    lose or gain a delivery in this batch are recomputed.
    """
    if _done(wh, "hourly", batch_id):
        return
    valid = P.parse_deliveries(rows).where("valid")
    fresh = (valid.groupBy("delivery_id")
             .agg(F.max_by(F.struct("order_ts", "sum"), "id").alias("w"), F.max("id").alias("id"))
             .select("delivery_id", "id",
                     _hour(F.col("w.order_ts")).alias("hour_start"),
                     F.col("w.sum").alias("sum")))
    latest_schema = "delivery_id string, id bigint, hour_start timestamp_ntz, sum decimal(19,5)"
    old = wh.read(LATEST) if wh.has(LATEST) else spark.createDataFrame([], latest_schema)
    hourly = (wh.read(HOURLY) if wh.has(HOURLY) else
              spark.createDataFrame([], "hour_start timestamp_ntz, deliveries bigint, "
                                        "total_sum decimal(29,5)"))
    o, n = old.alias("o"), fresh.alias("n")
    j = o.join(n, "delivery_id", "full_outer")
    take_new = F.col("n.id").isNotNull() & (F.col("o.id").isNull() | (F.col("n.id") > F.col("o.id")))
    latest = j.select("delivery_id", *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
                                       .alias(c) for c in ("id", "hour_start", "sum")])
    touched = (j.where(take_new)
               .select(F.explode(F.array(F.col("o.hour_start"), F.col("n.hour_start"))).alias("hour_start"))
               .where(F.col("hour_start").isNotNull()).distinct())
    # both tables are committed together, so a replayed batch finds neither applied
    recomputed = (latest.join(touched, "hour_start", "left_semi").groupBy("hour_start")
                  .agg(F.count(F.lit(1)).alias("deliveries"),
                       F.sum("sum").cast("decimal(29,5)").alias("total_sum")))
    kept = hourly.join(touched, "hour_start", "left_anti")
    wh.commit({LATEST: latest, HOURLY: kept.unionByName(recomputed)},
              meta={"stream:hourly": batch_id})


def run_hourly(spark: SparkSession, folder: str, warehouse_root: str,
               files_per_trigger: int | None = None) -> Warehouse:
    wh = Warehouse(spark, warehouse_root)
    _run(log_stream(spark, folder, files_per_trigger),
         lambda df, bid: hourly_batch(spark, wh, df, bid), f"{warehouse_root}/_streams/hourly")
    return wh


def streaming_hourly_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per-hour delivery counts and totals maintained from the raw delivery stream."""
    wh = run_hourly(spark, table_glob(root, TB.DELIVERY_LOG), scratch_path(spark, "warehouse"))
    return wh.read(HOURLY)


# -- dimension, facts and ledgers ---------------------------------------------------

def _affected_months(changed: DataFrame) -> DataFrame:
    return changed.select("courier_id", F.year("order_ts").alias("settlement_year"),
                          F.month("order_ts").alias("settlement_month")).distinct()


def refresh_ledgers(wh: Warehouse, fresh_days: PartReplace, couriers: DataFrame,
                    changed: DataFrame) -> dict[str, DataFrame]:
    """Recompute only the ledger rows touched by ``changed`` fact versions.

    A table of courier-month aggregates (count, total, rating sum, tips and the
    four tier payouts) is kept alongside the ledgers.  Per trigger only the touched
    courier-months are re-aggregated, from the fact days of those months; monthly
    rows are rebuilt from them, and the lifetime rows of a touched courier from
    its month aggregates -- a few rows per courier, never a rescan of its facts.
    ``fresh_days`` is the new content of the fact days that the same commit will store.

    If another job stored facts since the aggregates were written, or there are none yet, both
    ledgers are built from all facts.
    """
    if wh.written(WJ.FCT_DELIVERIES) != wh.written(MONTH_TOTALS) or not wh.has(MONTH_TOTALS):
        others = [d for d in wh.partitions(WJ.FCT_DELIVERIES) if d not in set(fresh_days.touched)]
        facts = fresh_days.rows.unionByName(wh.read_parts(WJ.FCT_DELIVERIES, others)) if others else fresh_days.rows
        totals = M.courier_months(facts, with_tier_payouts=True)
        return {MONTH_TOTALS: totals,
                LEDGER_MONTHLY: M.monthly_from_months(totals, couriers).select(*M.LEDGER_COLUMNS),
                LEDGER_LIFETIME: M.lifetime_from_months(totals, couriers)}
    months = _affected_months(changed)
    couriers_hit = months.select("courier_id").distinct()
    # the fact table is stored by day: read only the days of the touched months
    # (the month values are few and read on the driver)
    touched = {r["m"] for r in changed.select(F.date_format("order_ts", "yyyy-MM").alias("m"))
               .distinct().collect()}
    days = [d for d in wh.partitions(WJ.FCT_DELIVERIES)
            if d[:7] in touched and d not in set(fresh_days.touched)]
    month_facts = fresh_days.rows
    if days:
        month_facts = month_facts.unionByName(wh.read_parts(WJ.FCT_DELIVERIES, days))
    keys = list(M.LEDGER_KEYS)
    fresh = M.courier_months(month_facts, with_tier_payouts=True).join(months, keys, "left_semi")
    totals = wh.read(MONTH_TOTALS).join(months, keys, "left_anti").unionByName(fresh)
    part_monthly = M.monthly_from_months(fresh, couriers).select(*M.LEDGER_COLUMNS)
    part_life = M.lifetime_from_months(totals.join(couriers_hit, "courier_id", "left_semi"),
                                       couriers)
    out = {MONTH_TOTALS: totals}
    for name, part, drop in ((LEDGER_MONTHLY, part_monthly, months),
                             (LEDGER_LIFETIME, part_life, couriers_hit)):
        on = keys if name == LEDGER_MONTHLY else ["courier_id"]
        out[name] = wh.read(name).join(drop, on, "left_anti").unionByName(part)
    return out


def warehouse_batch(spark: SparkSession, wh: Warehouse, rows: DataFrame, batch_id: int,
                    root: str, with_ledgers: bool = True) -> None:
    """Apply one micro-batch of both raw logs: land, load couriers, then deliveries."""
    if _done(wh, "load", batch_id):
        return
    logs = []
    for log_name, table in (("courier", WJ.RAW_COURIERS), ("delivery", WJ.RAW_DELIVERIES)):
        wh.append(table, rows.where(F.col("log") == F.lit(log_name)).drop("log"), f"batch-{batch_id}")
        logs.append(wh.read_log(table, LOG_SCHEMA))
    loader = WJ.WarehouseLoader(spark, root, warehouse_root=wh.root, courier_log=logs[0], delivery_log=logs[1])
    loader.run_couriers()

    def ledgers(res: L.DeliveryLoad, old_facts: DataFrame, days: PartReplace):
        """Ledger tables and batch marker, committed together with the facts."""
        done = {"stream:load": batch_id}
        if not with_ledgers:
            return {}, done
        changed_new = res.batch.select("courier_id", "order_ts")
        changed_old = (old_facts.join(res.batch.select("delivery_id"), "delivery_id", "left_semi")
                       .select("courier_id", "order_ts"))
        return refresh_ledgers(wh, days, loader.couriers(), changed_new.unionByName(changed_old)), done

    loader.run_deliveries(also=ledgers)


def run_warehouse(spark: SparkSession, root: str, warehouse_root: str,
                  courier_folder: str | None = None, delivery_folder: str | None = None,
                  files_per_trigger: int | None = None, with_ledgers: bool = True) -> Warehouse:
    """Process all raw rows available now from both logs; restartable at any point.

    By default the logs are the ``courier_log`` and ``delivery_log`` tables of
    ``root``; landing folders with many files can be named instead.
    """
    wh = Warehouse(spark, warehouse_root)
    if courier_folder is None:
        c = log_stream(spark, table_glob(root, TB.COURIER_LOG))
        d = log_stream(spark, table_glob(root, TB.DELIVERY_LOG))
    else:
        c = log_stream(spark, courier_folder, files_per_trigger)
        d = log_stream(spark, delivery_folder, files_per_trigger)
    stream = c.withColumn("log", F.lit("courier")).unionByName(
        d.withColumn("log", F.lit("delivery")))
    _run(stream, lambda df, bid: warehouse_batch(spark, wh, df, bid, root, with_ledgers),
         f"{warehouse_root}/_streams/warehouse")
    return wh


def streaming_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Courier dimension and delivery facts kept current from both raw streams."""
    wh = run_warehouse(spark, root, scratch_path(spark, "warehouse"), with_ledgers=False)
    return wh.read(WJ.FCT_DELIVERIES).select(*L.FACT_SCHEMA.fieldNames())


def streaming_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly courier ledger kept current from both raw streams."""
    wh = run_warehouse(spark, root, scratch_path(spark, "warehouse"))
    return wh.read(LEDGER_MONTHLY)
