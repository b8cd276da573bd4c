"""Rewrite the raw logs without records that were landed again unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions import payloads as P
from ledgerline.plans.warehouse_jobs import RAW_COURIERS, RAW_DELIVERIES, RAW_SCHEMA
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import Warehouse


def without_unchanged(parsed: DataFrame, key: str) -> DataFrame:
    """Raw log rows whose text differs from that of the landing of the same ``key`` just before.

    Rows without a key stay, each in a group of its own, so that they don't meet in one task.
    """
    alone: Column = F.when(F.col(key).isNull(), F.col("id"))
    before = F.lag("object_value").over(Window.partitionBy(key, alone).orderBy("id"))
    return (parsed.withColumn("before", before).where(~F.col("object_value").eqNullSafe(F.col("before")) | F.col(key).isNull())
            .select(*RAW_SCHEMA.fieldNames()))


def compact_raw_logs(wh: Warehouse) -> None:
    """Replace both stored raw logs by their compacted form, together.

    Later loads give the same warehouse: of equal landings in a row, the first stays, and its id comes
    before every other change.
    """
    couriers, deliveries = (wh.read_log(t, RAW_SCHEMA) for t in (RAW_COURIERS, RAW_DELIVERIES))
    wh.replace_logs({RAW_COURIERS: without_unchanged(P.parse_couriers(couriers, keep_text=True), "courier_id"),
                     RAW_DELIVERIES: without_unchanged(P.parse_deliveries(deliveries, keep_text=True), "delivery_id")})


def raw_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Store both raw logs, compact them, and return the rows that stay."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    logs = {RAW_COURIERS: TB.COURIER_LOG, RAW_DELIVERIES: TB.DELIVERY_LOG}
    for stored, name in logs.items():
        wh.append(stored, TB.read_log(spark, root, name), "landed")
    compact_raw_logs(wh)
    couriers, deliveries = (wh.read_log(stored, RAW_SCHEMA).select(F.lit(name).alias("log_name"), "*") for stored, name in logs.items())
    return couriers.unionByName(deliveries)
