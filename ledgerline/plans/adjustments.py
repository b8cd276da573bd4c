"""Courier payouts that changed after their month had closed.

Deliveries land late or are corrected, so a month's ledger can differ from what was known, and paid,
when the month ended.  Each landed version of a delivery counts from its landing until the next one's; so
the closed facts of every month are found in one pass, without loading each month again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions import payloads as P
from ledgerline.operators import gate
from ledgerline.plans import checkpoints as C
from ledgerline.plans import loads as L
from ledgerline.plans import marts as M
from ledgerline.sources import tables as TB

AMOUNTS = ("rate", "sum", "tip_sum")


def closed_and_final(versions: DataFrame) -> DataFrame:
    """Per delivery, courier and order month: the ``closed`` and ``final`` amounts, null where it didn't count.

    ``versions`` are typed log rows with ``id`` and ``update_ts``.  The final version of a delivery has the largest
    ``id``.  The closed one of a month has the largest id of those landed before the month was over.
    """
    later = Window.partitionBy("delivery_id").orderBy("id").rowsBetween(1, Window.unboundedFollowing)
    over = F.make_timestamp_ntz(F.year("order_ts"), F.month("order_ts"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)) + F.expr("INTERVAL 1 MONTH")
    replaced = F.min("update_ts").over(later)
    amounts = F.struct("order_ts", *AMOUNTS)
    known = (versions.withColumns({"replaced": replaced, "last": F.count("id").over(later) == 0})
             .withColumn("in_time", (F.col("update_ts") < over) & F.coalesce(F.col("replaced") >= over, F.lit(True))))
    return (known.where("last or in_time")
            .groupBy("delivery_id", "courier_id", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month"))
            .agg(F.max(F.when(F.col("in_time"), amounts)).alias("closed"), F.max(F.when(F.col("last"), amounts)).alias("final")))


def payout_adjustments(versions: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per courier and month whose reward changed after the month: both rewards and why they differ.

    ``late_deliveries`` count only in the final ledger; ``corrected_deliveries`` count in both with other
    amounts.  A courier without deliveries in one of the ledgers has a reward of 0 there.
    """
    found = closed_and_final(versions)
    keys = list(M.LEDGER_KEYS)

    def rewards(side: str) -> DataFrame:
        facts = found.where(F.col(side).isNotNull()).select("courier_id", f"{side}.*")
        return M.ledger_monthly(facts, couriers).select(*keys, F.col("courier_reward_sum").alias(f"{side}_reward"))

    corrected = [~F.col(f"closed.{c}").eqNullSafe(F.col(f"final.{c}")) for c in AMOUNTS]
    reasons = found.groupBy(*keys).agg(
        F.count_if(F.col("closed").isNull()).alias("late_deliveries"),
        F.count_if(F.col("closed").isNotNull() & F.col("final").isNotNull() & (corrected[0] | corrected[1] | corrected[2]))
        .alias("corrected_deliveries"))
    closed, final = (F.coalesce(f"{side}_reward", F.lit(0)).cast(P.MONEY) for side in ("closed", "final"))
    return (reasons.join(rewards("closed"), keys, "left").join(rewards("final"), keys, "left")
            .select(*keys, closed.alias("closed_reward"), final.alias("final_reward"),
                    (final - closed).cast("decimal(20,5)").alias("adjustment"), "late_deliveries", "corrected_deliveries")
            .where("adjustment != 0"))


def accepted_versions(spark: SparkSession, root: str, couriers: DataFrame) -> DataFrame:
    """Every version of a delivery that the fact load accepts, with its log id and landing time."""
    start = C.read_checkpoint(TB.read_table(spark, root, TB.WORKFLOW_SETTINGS), C.DELIVERIES_WORKFLOW)
    log = TB.read_log(spark, root, TB.DELIVERY_LOG).where(F.col("id") > F.lit(start))
    blocker = gate.find_blocker(P.readable_courier_keys(log).where("readable"), couriers, "courier_id")
    return P.parse_deliveries(gate.before(log, blocker)).where("valid")


def courier_payout_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Payouts changed by deliveries that landed or were corrected after their month."""
    couriers = L.courier_dimension(spark, root)
    return payout_adjustments(accepted_versions(spark, root, couriers), couriers)
