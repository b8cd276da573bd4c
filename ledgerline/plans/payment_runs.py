"""Monthly payment runs: each pays what the ledger then owes beyond earlier payments.

A delivery's version counts from the first run after it landed until the run after its replacement.  So
each version adds to a courier's month at one run and is taken off at another, and running totals
over these few changes give the ledger as every run saw it, without computing it again for each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions import payouts as PO
from ledgerline.plans import loads as L
from ledgerline.plans import marts as M
from ledgerline.plans.adjustments import accepted_versions

FIRST_RUN, LAST_RUN = _dt.date(2025, 2, 1), _dt.date(2026, 8, 1)
OWED = "decimal(29,5)"


def _next_month(ts: Column) -> Column:
    """The first day of the month after ``ts``."""
    return F.add_months(F.trunc(ts, "month"), 1)


def reward_changes(versions: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``courier_id, run_date, change``: by how much the rewards of ended months differ from the run before."""
    later = Window.partitionBy("delivery_id").orderBy("id").rowsBetween(1, Window.unboundedFollowing)
    spans = (versions.withColumn("replaced", F.min("update_ts").over(later))
             .withColumn("since", F.greatest(_next_month(F.col("update_ts")), _next_month(F.col("order_ts")), F.lit(first)))
             .withColumn("until", _next_month(F.col("replaced")))
             .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    steps = F.array(F.struct(F.col("since").alias("run_date"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("run_date"), F.lit(-1).alias("sign")))
    amounts = {"n": F.lit(1), "total": F.col("sum"), "rate_sum": F.col("rate").cast("long"), "tips": F.col("tip_sum"),
               **{f"pay{i}": PO.per_order_payout(F.col("sum"), i) for i in range(len(PO.TIERS))}}
    months = ["courier_id", "settlement_year", "settlement_month"]
    changes = (spans.select("courier_id", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month"),
                            *[c.alias(k) for k, c in amounts.items()], F.inline(steps))
               .where(F.col("run_date") <= F.lit(last))
               .groupBy(*months, "run_date").agg(*[F.sum(F.when(F.col("sign") > 0, F.col(k)).otherwise(-F.col(k))).alias(k) for k in amounts]))
    so_far = Window.partitionBy(*months).orderBy("run_date")
    known = changes.select(*months, "run_date", *[F.sum(k).over(so_far).alias(k) for k in amounts])
    reward = F.when(F.col("n") > 0, M.reward(M.tier_payout(), F.col("tips").cast(M.TOTAL))).otherwise(F.lit(0)).cast(OWED)
    return (known.withColumn("reward", reward)
            .select("courier_id", "run_date", (F.col("reward") - F.coalesce(F.lag("reward").over(so_far), F.lit(0))).alias("change"))
            .groupBy("courier_id", "run_date").agg(F.sum("change").alias("change")))


def payment_runs(versions: DataFrame, first: _dt.date = FIRST_RUN, last: _dt.date = LAST_RUN) -> DataFrame:
    """``run_date, courier_id, owed, paid_before, paid`` for every monthly run from ``first`` to ``last``.

    ``versions`` are the accepted log rows with ``id`` and ``update_ts``.  If less is owed than was paid, nothing is
    claimed back; it is set against later runs.  A courier appears once something is owed or was paid.
    """
    runs = Window.partitionBy("courier_id").orderBy("run_date")
    month = F.expr("INTERVAL 1 MONTH")
    upto = F.coalesce(F.add_months(F.lead("run_date").over(runs), -1), F.lit(last))
    owed = (reward_changes(versions, first, last)
            .select("courier_id", "run_date", F.sum("change").over(runs).cast(OWED).alias("owed"), upto.alias("upto"))
            .select("courier_id", "owed", F.explode(F.sequence("run_date", "upto", month)).alias("run_date")))
    before = F.greatest(F.lit(0), F.coalesce(F.max("owed").over(runs.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).cast(OWED)
    return (owed.withColumn("paid_before", before).where("owed != 0 or paid_before != 0")
            .select("run_date", "courier_id", "owed", "paid_before",
                    F.greatest(F.lit(0), F.col("owed") - F.col("paid_before")).cast(OWED).alias("paid")))


def courier_payment_runs(spark: SparkSession, root: str) -> DataFrame:
    """What each courier is paid at every monthly run."""
    return payment_runs(accepted_versions(spark, root, L.courier_dimension(spark, root)))
