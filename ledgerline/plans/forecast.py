"""How many deliveries to expect in each hour of the coming week.

Orders follow the hours of the week, so an hour's forecast is its median over the last weeks, which
a single burst of orders does not move.  Few weeks follow a trend, many smooth out chance.  The
number of weeks is the one that would have forecast the past best.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators import stats
from ledgerline.plans import loads as L

WEEK_HOURS = 168
START = _dt.datetime(2026, 6, 1)
# The numbers of past weeks that a median may cover, and the weeks of history that are looked at.
SPANS = [1, 2, 3, 4, 6, 8, 13, 26, 52]
HISTORY_WEEKS = 104


def hourly_counts(facts: DataFrame, start: _dt.datetime) -> DataFrame:
    """``week, slot, n``: deliveries by hour of the week that begins at ``start``; week -1 is the one before."""
    hour = F.floor(stats.micros_between(F.lit(start).cast("timestamp_ntz"), F.col("order_ts")) / 3_600_000_000)
    return (facts.where("order_ts is not null").groupBy(hour.alias("hour")).agg(F.count("*").alias("n"))
            .select(F.floor(F.col("hour") / WEEK_HOURS).alias("week"),
                    F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot"), "n"))


def demand_forecast(facts: DataFrame, start: _dt.datetime = START) -> DataFrame:
    """``hour_start, forecast, actual`` for each of the 168 hours from ``start`` on.

    Only facts ordered before ``start`` shape the forecast; without any it is 0.
    """
    # At most one row an hour is left of the facts, so all windows here are small.
    counts = hourly_counts(facts, start).where(F.col("week").between(-HISTORY_WEEKS, 0)).persist()
    first = counts.where("week < 0").agg(F.min("week")).first()[0] or 0
    spark = facts.sparkSession
    grid = (spark.range(WEEK_HOURS).select(F.col("id").alias("slot"), F.explode(F.sequence(F.lit(first), F.lit(0))).alias("week"))
            .join(counts, ["week", "slot"], "left").select("week", "slot", F.coalesce("n", F.lit(0)).alias("n")))
    weeks = Window.partitionBy("slot").orderBy("week")
    usual = grid.select("*", *[F.percentile("n", 0.5).over(weeks.rowsBetween(-k, -1)).alias(f"usual{k}") for k in SPANS]).persist()
    errors = usual.where("week < 0").agg(*[F.sum(F.abs(F.col(f"usual{k}") - F.col("n"))).alias(str(k)) for k in SPANS]).first()
    best = min(reversed(SPANS), key=lambda k: errors[str(k)] or 0)
    return usual.where("week = 0").select(
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_start"),
        F.coalesce(F.col(f"usual{best}"), F.lit(0.0)).alias("forecast"), F.col("n").alias("actual"))


def delivery_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries expected and made in each hour of the first week of June 2026."""
    return demand_forecast(L.delivery_facts(spark, root))
