"""The two financial marts: the courier payout ledger and the restaurant settlement.

Both are full recomputes from the warehouse, written in exact decimals.

* ``ledger_monthly`` follows the written payout rules: per courier and month of
  the order time, a rating tier chosen on the unrounded monthly mean, a per-order
  minimum, and the 5 % commission on tips only.
* ``ledger_lifetime`` reproduces what the scheduled job computes: each active
  month carries the courier's all-time totals, one minimum of 100 on the whole
  payout, NULL at a mean of exactly 4.9, and the commission on payout and tips.
* ``restaurant_settlement`` is the daily report per active restaurant version
  over closed orders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.functions import payouts as PO
from ledgerline.operators.quality import Constraints

LEDGER_COLUMNS = ("courier_id", "courier_name", "settlement_year", "settlement_month",
                  "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                  "courier_order_sum", "courier_tips_sum", "courier_reward_sum")
LEDGER_KEYS = ("courier_id", "settlement_year", "settlement_month")
LEDGER_MONEY = ("orders_total_sum", "order_processing_fee", "courier_order_sum",
                "courier_tips_sum", "courier_reward_sum")
LEDGER_CONSTRAINTS = Constraints(
    keys=LEDGER_KEYS,
    not_null=LEDGER_COLUMNS,
    positive=("settlement_year", "settlement_month"),
    non_negative=("orders_count", "rate_avg") + LEDGER_MONEY,
)

SETTLEMENT_COLUMNS = ("restaurant_id", "restaurant_name", "settlement_date", "orders_count",
                      "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
                      "order_processing_fee", "restaurant_reward_sum")
SETTLEMENT_KEYS = ("restaurant_id", "settlement_date")
SETTLEMENT_MEASURES = SETTLEMENT_COLUMNS[3:]
SETTLEMENT_CONSTRAINTS = Constraints(keys=SETTLEMENT_KEYS, not_null=SETTLEMENT_COLUMNS)

# Instant at which restaurant versions are judged active by default.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


# Sums and payouts keep all their places when multiplied by a share: wider types would
# make the product drop digits before the final rounding.
TOTAL = T.DecimalType(29, 5)
PAYOUT = T.DecimalType(33, 7)


def courier_months(facts: DataFrame, with_tier_payouts: bool) -> DataFrame:
    """Partial aggregate per courier and month of ``order_ts``.

    ``n, total, rate_sum, tips`` and, when asked, the per-order payout summed
    under each of the four tiers (so the tier can be picked after the mean is
    known, still in one pass over the facts).
    """
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum("sum").alias("total"),
            F.sum(F.col("rate").cast("long")).alias("rate_sum"),
            F.sum("tip_sum").alias("tips")]
    if with_tier_payouts:
        aggs += [F.sum(PO.per_order_payout(F.col("sum"), i)).alias(f"pay{i}")
                 for i in range(len(PO.TIERS))]
    return (facts.select("courier_id", F.year("order_ts").alias("settlement_year"),
                         F.month("order_ts").alias("settlement_month"),
                         "sum", "tip_sum", "rate")
            .groupBy("courier_id", "settlement_year", "settlement_month").agg(*aggs))


def _with_names(rows: DataFrame, couriers: DataFrame) -> DataFrame:
    names = (couriers.select("courier_id", "courier_name"))
    return rows.join(names, "courier_id", "left")


def ledger_monthly(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """The monthly ledger by the written rules (one row per courier and month)."""
    return monthly_from_months(courier_months(facts, with_tier_payouts=True), couriers)


def tier_payout() -> Column:
    """The payout of a courier-month aggregate under the tier that its mean rating gives."""
    idx = PO.tier_index(F.col("rate_sum"), F.col("n"))
    order_sum = F.lit(None).cast(PAYOUT)
    for i in range(len(PO.TIERS)):
        order_sum = F.when(idx == i, F.col(f"pay{i}").cast(PAYOUT)).otherwise(order_sum)
    return order_sum


def reward(order_sum: Column, tips: Column) -> Column:
    """What a courier gets for a month: the payout and the tips less their commission."""
    return PO.money(order_sum + tips * PO.lit_dec(PO.TIP_PAYOUT))


def monthly_from_months(m: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly ledger rows from courier-month aggregates (with tier payouts)."""
    order_sum = tier_payout()
    out = m.select(
        "courier_id", "settlement_year", "settlement_month",
        F.col("n").cast("int").alias("orders_count"),
        PO.money(F.col("total")).alias("orders_total_sum"),
        PO.rounded_rate_avg(F.col("rate_sum"), F.col("n")).alias("rate_avg"),
        PO.money(F.col("total") * PO.lit_dec(PO.PROCESSING_FEE)).alias("order_processing_fee"),
        PO.money(order_sum).alias("courier_order_sum"),
        PO.money(F.col("tips")).alias("courier_tips_sum"),
        reward(order_sum, F.col("tips")).alias("courier_reward_sum"),
        F.col("rate_sum"), F.col("n"),
    )
    return _with_names(out, couriers).select(*LEDGER_COLUMNS, "rate_sum", "n")


def ledger_lifetime(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """The ledger as the scheduled job computes it: all-time totals on every active month.

    Facts are first reduced to courier-month rows; the all-time totals are a
    window over those few rows per courier, so the courier holding a tenth of all
    deliveries costs one small partition, not a tenth of the facts.
    """
    return lifetime_from_months(courier_months(facts, with_tier_payouts=False), couriers)


def lifetime_from_months(m: DataFrame, couriers: DataFrame) -> DataFrame:
    """Lifetime ledger rows from courier-month aggregates: the all-time totals are a
    window over each courier's month rows."""
    w = Window.partitionBy("courier_id")
    life = m.select("courier_id", "settlement_year", "settlement_month",
                    F.sum("n").over(w).alias("n"), F.sum("total").over(w).cast(TOTAL).alias("total"),
                    F.sum("rate_sum").over(w).alias("rate_sum"),
                    F.sum("tips").over(w).cast(TOTAL).alias("tips"))
    payout = PO.payout_floor(PO.lifetime_share_payout(F.col("total"), F.col("rate_sum"),
                                                      F.col("n"))).cast(PAYOUT)
    out = life.select(
        "courier_id", "settlement_year", "settlement_month",
        F.col("n").cast("int").alias("orders_count"),
        PO.money(F.col("total")).alias("orders_total_sum"),
        PO.rounded_rate_avg(F.col("rate_sum"), F.col("n")).alias("rate_avg"),
        PO.money(F.col("total") * PO.lit_dec(PO.PROCESSING_FEE)).alias("order_processing_fee"),
        PO.money(payout).alias("courier_order_sum"),
        PO.money(F.col("tips")).alias("courier_tips_sum"),
        PO.money((payout + F.col("tips")) * PO.lit_dec(PO.TIP_PAYOUT)).alias("courier_reward_sum"),
    )
    return _with_names(out, couriers).select(*LEDGER_COLUMNS)


def restaurant_settlement(versions: DataFrame, orders: DataFrame, lines: DataFrame,
                          time_points: DataFrame,
                          as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily settlement per active restaurant version over closed orders.

    Lines are first summed per order (one shuffle on ``order_id``, partial
    aggregation map-side); the order count then is a plain count, since an
    order belongs to exactly one restaurant version and one day.  The version
    and time dimensions are small and joined by broadcast once checked.
    """
    fee = PO.lit_dec(PO.PROCESSING_FEE)
    per_order = lines.groupBy("order_id").agg(
        F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("bonus_paid"),
        F.sum("bonus_grant").alias("bonus_granted"),
        F.sum(F.col("total_sum") * fee).alias("fee"),
        F.sum(F.col("total_sum") - F.col("total_sum") * fee - F.col("bonus_payment")).alias("reward"))
    closed = (orders.where(F.col("order_status") == F.lit("CLOSED"))
              .select(F.col("id").alias("order_id"), F.col("restaurant_id").alias("version_id"),
                      "timestamp_id"))
    active = (versions.where(F.col("active_to") > F.lit(as_of))
              .select(F.col("id").alias("version_id"), "restaurant_name"))
    days = time_points.select(F.col("id").alias("timestamp_id"),
                              F.col("date").alias("settlement_date"))
    j = (closed.join(active, "version_id")
         .join(per_order, "order_id")
         .join(days, "timestamp_id"))
    g = j.groupBy("version_id", "restaurant_name", "settlement_date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("total"), F.sum("bonus_paid").alias("bonus_paid"),
        F.sum("bonus_granted").alias("bonus_granted"), F.sum("fee").alias("fee"),
        F.sum("reward").alias("reward"))
    return g.select(
        F.col("version_id").alias("restaurant_id"), "restaurant_name", "settlement_date",
        F.col("orders_count").cast("int").alias("orders_count"),
        PO.money(F.col("total")).alias("orders_total_sum"),
        PO.money(F.col("bonus_paid")).alias("orders_bonus_payment_sum"),
        PO.money(F.col("bonus_granted")).alias("orders_bonus_granted_sum"),
        PO.money(F.col("fee")).alias("order_processing_fee"),
        PO.money(F.col("reward")).alias("restaurant_reward_sum"))
