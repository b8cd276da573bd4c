"""Delivery reports over a folder of raw logs.

Each job loads the facts from the logs (couriers first, then deliveries up to the blocker)
and applies the report of the same name in ``fact_reports``.  Where facts are stored, call
that report on them instead: ``fact_reports.courier_tenure(warehouse.facts())``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import payloads as P
from ledgerline.plans import fact_reports as R
from ledgerline.plans import loads as L
from ledgerline.sources import tables as TB


def daily_delivery_volume(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_delivery_volume(L.delivery_facts(spark, root))


def delivery_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_duration_stats(L.delivery_facts(spark, root))


def approx_delivery_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_delivery_duration_quantiles(L.delivery_facts(spark, root))


def approx_active_couriers_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_active_couriers_daily(L.delivery_facts(spark, root))


def courier_shift_sessions(spark: SparkSession, root: str) -> DataFrame:
    return R.courier_shift_sessions(L.delivery_facts(spark, root))


def courier_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return R.courier_rolling_7d(L.delivery_facts(spark, root))


def courier_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return R.courier_cohort_retention(L.delivery_facts(spark, root))


def rating_distribution_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_distribution_monthly(L.delivery_facts(spark, root))


def courier_tenure(spark: SparkSession, root: str) -> DataFrame:
    return R.courier_tenure(L.delivery_facts(spark, root))


def tip_rate_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return R.tip_rate_by_rating(L.delivery_facts(spark, root))


def sorted_delivery_page(spark: SparkSession, root: str) -> DataFrame:
    return R.sorted_delivery_page(L.delivery_facts(spark, root))


def approx_top_couriers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Couriers carrying at least ``share`` of all valid delivery rows.

    The per-courier count is a map-side combined aggregate: each task sends one
    partial count per courier it saw, so even the hottest courier costs a few
    bytes of shuffle.  The counts are exact, well inside the allowed error.
    """
    log = TB.read_log(spark, root, TB.DELIVERY_LOG)
    valid = P.parse_deliveries(log).where("valid").select("courier_id")
    counts = valid.groupBy("courier_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    n = valid.count()
    return counts.where(F.col("rows_estimate") >= F.lit(n * share))
