"""Reports over delivery facts: each takes a DataFrame of facts, stored or just loaded.

All aggregate with partial aggregation before any shuffle.  Windows are only used over
pre-aggregated rows (one per courier and day or month) or within one courier's day, never
over all facts of one courier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators import stats

MICROS_PER_MINUTE = 60_000_000.0


def daily_delivery_volume(facts: DataFrame) -> DataFrame:
    """Per order date: deliveries, couriers, totals, tips and mean rating."""
    return (facts.groupBy(F.to_date("order_ts").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("courier_id").alias("couriers"),
                 F.sum("sum").cast("decimal(29,5)").alias("total_sum"),
                 F.sum("tip_sum").cast("decimal(29,5)").alias("tip_sum"),
                 F.avg(F.col("rate").cast("double")).alias("avg_rate")))


def _durations(facts: DataFrame) -> DataFrame:
    return facts.select("courier_id", F.year("order_ts").alias("order_year"),
                    F.month("order_ts").alias("order_month"),
                    stats.micros_between(F.col("order_ts"), F.col("delivery_ts")).alias("dur_us"))


def delivery_duration_stats(facts: DataFrame) -> DataFrame:
    """Per courier and month: exact nearest-rank median and 90th percentile, and max."""
    d = _durations(facts)
    keys = ["courier_id", "order_year", "order_month"]
    # the maximum is the value at rank n, found in the same counting pass
    pct = stats.exact_rank_values(d, keys, "dur_us", {"p50": 0.5, "p90": 0.9, "top": 1.0})
    return pct.select(
        *keys, F.col("n").alias("deliveries"),
        (F.col("p50") / MICROS_PER_MINUTE).alias("p50_minutes"),
        (F.col("p90") / MICROS_PER_MINUTE).alias("p90_minutes"),
        (F.col("top") / MICROS_PER_MINUTE).alias("max_minutes"))


def approx_delivery_duration_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: approximate p50/p90/p99 durations (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so memory
    per month is bounded whatever the number of deliveries.
    """
    d = _durations(facts)
    q = F.percentile_approx("dur_us", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("deliveries"),
                                                   q.alias("q"))
    return g.select("order_year", "order_month", "deliveries",
                    *[(F.col("q")[i] / MICROS_PER_MINUTE).alias(n)
                      for i, n in enumerate(["p50_minutes", "p90_minutes", "p99_minutes"])])


def approx_active_couriers_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: HyperLogLog++ estimate of distinct active couriers."""
    return (facts.groupBy(F.to_date("order_ts").alias("order_date"))
            .agg(F.approx_count_distinct("courier_id", rsd).alias("couriers_estimate")))


def courier_shift_sessions(facts: DataFrame, gap_minutes: int = 90) -> DataFrame:
    """Each courier's deliveries split into sessions at order gaps over ``gap_minutes``."""
    f = facts.select("courier_id", "order_ts", "delivery_ts", "sum")
    s = stats.sessionize(f, "courier_id", "order_ts", gap_minutes)
    return (s.groupBy("courier_id", "session_start")
            .agg(F.max("delivery_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.sum("sum").cast("decimal(29,5)").alias("total_sum")))


def courier_rolling_7d(facts: DataFrame, days: int = 7) -> DataFrame:
    """Per courier and active day: deliveries and totals over the ``days`` days ending then."""
    daily = (facts.groupBy("courier_id", F.to_date("order_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("sum").alias("t"),
                  F.sum("tip_sum").alias("tips")))
    w = (Window.partitionBy("courier_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("courier_id", "day",
                        F.sum("n").over(w).alias("deliveries_7d"),
                        F.sum("t").over(w).cast("decimal(29,5)").alias("total_7d"),
                        F.sum("tips").over(w).cast("decimal(29,5)").alias("tips_7d"))


def courier_cohort_retention(facts: DataFrame) -> DataFrame:
    """Couriers by month of first delivery, and how many are active k months later."""
    active = facts.select("courier_id", F.trunc("order_ts", "month").alias("month")).distinct()
    first = active.groupBy("courier_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(first, "courier_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    return (j.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_month")
            .select(F.col("cohort_month").cast("date"), "month_offset", "cohort_size", "active"))


def rating_distribution_monthly(facts: DataFrame) -> DataFrame:
    """Per month: the number of facts at each stored rating."""
    return (facts.groupBy(F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month"), "rate")
            .agg(F.count(F.lit(1)).alias("deliveries")))


def courier_tenure(facts: DataFrame) -> DataFrame:
    """Per courier: first and last active month, active months and deliveries."""
    months = (facts.groupBy("courier_id", F.trunc("order_ts", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (months.groupBy("courier_id")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).alias("active_months"),
                 F.sum("n").alias("deliveries")))


def tip_rate_by_rating(facts: DataFrame) -> DataFrame:
    """Per stored rating: deliveries, tipped deliveries and tip share of order value."""
    g = facts.groupBy("rate").agg(F.count(F.lit(1)).alias("deliveries"),
                                  F.count_if(F.col("tip_sum") > 0).alias("tipped"),
                                  F.sum("tip_sum").alias("tips"), F.sum("sum").alias("total"))
    return g.select("rate", "deliveries", "tipped",
                    F.when(F.col("total") != 0,
                           F.col("tips").cast("double") / F.col("total").cast("double"))
                    .alias("tip_share"))


def sorted_delivery_page(facts: DataFrame, offset: int = 500, limit: int = 50) -> DataFrame:
    """One page of facts sorted by order time, ties by delivery id, as the API pages.

    ``orderBy().offset().limit()`` plans as a bounded top-k per task: each task
    keeps at most ``offset + limit`` rows.
    """
    f = facts.select("delivery_id", "courier_id", "order_ts", "sum")
    page = f.orderBy("order_ts", "delivery_id").offset(offset).limit(limit)
    w = Window.partitionBy(F.lit(0)).orderBy("order_ts", "delivery_id")
    # the page holds at most ``limit`` rows, so numbering it in one window is fine
    return page.select((F.row_number().over(w) + F.lit(offset)).cast("long").alias("position"),
                       "delivery_id", "courier_id", "order_ts", "sum")


def courier_busy_months(facts: DataFrame) -> DataFrame:
    """Per courier and month of order: minutes with an order open, and the most open at once.

    An order is open from ``order_ts`` up to but not including ``delivery_ts``; open time
    past the month's end counts for the month of the order.  Months without open time are
    left out.
    """
    keys = ["courier_id", "settlement_year", "settlement_month"]
    changes = F.array(F.struct(F.col("order_ts").alias("at"), F.lit(1).alias("opened")),
                      F.struct(F.col("delivery_ts").alias("at"), F.lit(-1).alias("opened")))
    steps = (facts.where(F.col("delivery_ts") > F.col("order_ts"))
             .select("courier_id", F.year("order_ts").alias("settlement_year"),
                     F.month("order_ts").alias("settlement_month"), F.inline(changes)))
    spans = stats.open_spans(steps, keys, "at", "opened")
    return spans.groupBy(*keys).agg(
        (F.sum(F.when(F.col("n_open") > 0, F.col("span_us"))) / MICROS_PER_MINUTE).alias("busy_minutes"),
        F.max("n_open").alias("max_open"))
