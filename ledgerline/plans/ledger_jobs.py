"""Courier ledger jobs: build, check and publish the ledgers, and reports over them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions import payouts as PO
from ledgerline.operators import quality as Q
from ledgerline.plans import checkpoints as C
from ledgerline.plans import fact_reports as R
from ledgerline.plans import loads as L
from ledgerline.plans import marts as M
from ledgerline.plans.restaurant_jobs import SETTLEMENT_TABLE, merge_settlement
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import Warehouse

LEDGER_TABLE = "dm_courier_ledger"
LIFETIME_LEDGER_TABLE = "dm_courier_ledger_lifetime"


def _facts_and_couriers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cl = L.courier_load_from(spark, root)
    dl = L.delivery_load_from(spark, root, couriers=cl.dimension)
    return dl.facts, cl.dimension


def _persisted_load(spark: SparkSession, root: str) -> tuple[L.DeliveryLoad, DataFrame]:
    """The delivery load with its batch parse kept, for jobs that write their result
    and can release the parse afterwards."""
    cl = L.courier_load_from(spark, root)
    settings = TB.read_table(spark, root, TB.WORKFLOW_SETTINGS)
    start = C.read_checkpoint(settings, C.DELIVERIES_WORKFLOW)
    dl = L.load_deliveries(TB.read_log(spark, root, TB.DELIVERY_LOG), cl.dimension, None,
                           start, persist=True)
    return dl, cl.dimension


def monthly_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The monthly ledger over the loaded facts, with the tier inputs kept."""
    facts, couriers = _facts_and_couriers(spark, root)
    return M.ledger_monthly(facts, couriers)


def lifetime_ledger(spark: SparkSession, root: str) -> DataFrame:
    facts, couriers = _facts_and_couriers(spark, root)
    return M.ledger_lifetime(facts, couriers)


def publish_ledger(spark: SparkSession, ledger: DataFrame, table: str,
                   warehouse: Warehouse | None = None) -> tuple[Warehouse, int]:
    """Check the ledger's constraints; replace the whole table only when it is clean."""
    wh = warehouse or Warehouse(spark, scratch_path(spark, "warehouse"))
    kept = ledger.persist(StorageLevel.MEMORY_AND_DISK)  # checked, then written: computed once
    try:
        broken = Q.violating_row_count(kept, M.LEDGER_CONSTRAINTS)
        if broken == 0:
            wh.commit({table: kept})
    finally:
        kept.unpersist()
    return wh, broken


def courier_ledger_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payout ledger by the written rules, checked and written in full."""
    dl, couriers = _persisted_load(spark, root)
    try:
        ledger = M.ledger_monthly(dl.facts, couriers).select(*M.LEDGER_COLUMNS)
        wh, broken = publish_ledger(spark, ledger, LEDGER_TABLE)
    finally:
        dl.release()
    if broken:
        raise Q.ConstraintViolation(f"{broken} monthly ledger rows break constraints")
    return wh.read(LEDGER_TABLE)


def courier_ledger_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled job's ledger form.  Its rows are returned even when the write
    is refused (a NULL payout at a mean of exactly 4.9 blocks it)."""
    dl, couriers = _persisted_load(spark, root)
    try:
        ledger = M.ledger_lifetime(dl.facts, couriers)
        wh, broken = publish_ledger(spark, ledger, LIFETIME_LEDGER_TABLE)
    finally:
        dl.release()
    return wh.read(LIFETIME_LEDGER_TABLE) if broken == 0 else ledger


def ledger_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every constraint the lifetime ledger breaks, per rule and ledger key."""
    return Q.violations(lifetime_ledger(spark, root), M.LEDGER_CONSTRAINTS).select(
        "rule", *M.LEDGER_KEYS)


def ledger_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per month and rating tier of the monthly ledger: couriers, orders, payout."""
    led = monthly_ledger(spark, root)
    return (led.withColumn("tier_percent", PO.tier_percent(F.col("rate_sum"), F.col("n")))
            .groupBy("settlement_year", "settlement_month", "tier_percent")
            .agg(F.count(F.lit(1)).alias("couriers"),
                 F.sum("orders_count").cast("long").alias("orders"),
                 PO.money(F.sum("courier_order_sum")).alias("payout")))


def ledger_method_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and month: reward by the written rules vs the scheduled form."""
    facts, couriers = _facts_and_couriers(spark, root)
    monthly = M.ledger_monthly(facts, couriers).select(
        *M.LEDGER_KEYS, F.col("courier_reward_sum").alias("monthly_reward"))
    life = M.ledger_lifetime(facts, couriers).select(
        *M.LEDGER_KEYS, F.col("courier_reward_sum").alias("lifetime_reward"))
    return monthly.join(life, list(M.LEDGER_KEYS), "full_outer").select(
        *M.LEDGER_KEYS, "monthly_reward", "lifetime_reward",
        (F.col("lifetime_reward") - F.col("monthly_reward")).cast("decimal(20,5)")
        .alias("difference"))


def top_couriers_by_reward(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` couriers with the highest reward; ties at the edge kept.

    The window is partitioned by month: a month holds one row per active courier,
    so no partition ever carries more than the couriers of one month.
    """
    led = monthly_ledger(spark, root)
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(
        F.col("courier_reward_sum").desc())
    return (led.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("settlement_year", "settlement_month", F.col("rank").cast("int"),
                    "courier_id", "courier_name", "courier_reward_sum"))


def courier_busy_time(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and month: time with an order open, most open at once, reward per busy hour.

    A month whose orders were never open has no busy time and no hourly reward.
    """
    facts, couriers = _facts_and_couriers(spark, root)
    busy = R.courier_busy_months(facts)
    led = M.ledger_monthly(facts, couriers).select(*M.LEDGER_KEYS, "courier_reward_sum")
    return led.join(busy, list(M.LEDGER_KEYS), "left").select(
        *M.LEDGER_KEYS, F.coalesce("busy_minutes", F.lit(0.0)).alias("busy_minutes"),
        F.coalesce("max_open", F.lit(0)).cast("long").alias("max_open"),
        (F.col("courier_reward_sum").cast("double") / (F.col("busy_minutes") / 60)).alias("reward_per_hour"))


def refresh_marts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute settlement and lifetime ledger, check both, write both or neither.

    Both tables are published by one warehouse commit, so a reader never sees one
    mart replaced without the other.  A stored settlement is merged with the new one, so
    days of versions that have expired since stay; the ledger is replaced.
    """
    settlement = M.restaurant_settlement(
        TB.read_table(spark, root, TB.RESTAURANT_VERSIONS),
        TB.read_table(spark, root, TB.ORDER_HEADS),
        TB.read_table(spark, root, TB.ORDER_LINES),
        TB.read_table(spark, root, TB.TIME_POINTS))
    ledger = lifetime_ledger(spark, root)
    settlement = settlement.persist(StorageLevel.MEMORY_AND_DISK)
    ledger = ledger.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        s_bad = Q.violating_row_count(settlement, M.SETTLEMENT_CONSTRAINTS)
        l_bad = Q.violating_row_count(ledger, M.LEDGER_CONSTRAINTS)
        written = s_bad == 0 and l_bad == 0
        wh = warehouse or Warehouse(spark, scratch_path(spark, "warehouse"))
        if written:
            merged = (merge_settlement(wh.read(SETTLEMENT_TABLE), settlement)
                      if wh.has(SETTLEMENT_TABLE) else settlement)
            wh.commit({SETTLEMENT_TABLE: merged, LIFETIME_LEDGER_TABLE: ledger})
            s_rows = wh.read(SETTLEMENT_TABLE).count()
            l_rows = wh.read(LIFETIME_LEDGER_TABLE).count()
        else:
            s_rows, l_rows = settlement.count(), ledger.count()
    finally:
        settlement.unpersist()
        ledger.unpersist()
    return spark.createDataFrame(
        [("restaurant_settlement", s_rows, s_bad, written),
         ("courier_ledger_lifetime", l_rows, l_bad, written)],
        "mart string, row_count bigint, violations bigint, written boolean")


def payout_statement(facts, couriers):
    """Per delivery: the tier its courier-month earned and the per-order payout.

    The month's tier comes from a courier-month aggregate (one row per courier and
    month, joined back by key), so a courier's facts are never gathered in one
    task.  Per courier and month the payouts add up to the monthly ledger's
    ``courier_order_sum``.
    """
    months = M.courier_months(facts, with_tier_payouts=False).select(
        *M.LEDGER_KEYS, PO.tier_index(F.col("rate_sum"), F.col("n")).alias("tier"))
    f = facts.select("courier_id", F.year("order_ts").alias("settlement_year"),
                     F.month("order_ts").alias("settlement_month"),
                     "delivery_id", "order_ts", "rate", "sum")
    j = f.join(months, list(M.LEDGER_KEYS))
    pay = F.lit(None).cast("decimal(38,7)")
    pct = F.lit(None).cast("int")
    for i, (p, _, _) in enumerate(PO.TIERS):
        pay = F.when(F.col("tier") == i, PO.per_order_payout(F.col("sum"), i)).otherwise(pay)
        pct = F.when(F.col("tier") == i, F.lit(p)).otherwise(pct)
    return j.select(*M.LEDGER_KEYS, "delivery_id", "order_ts", "rate", "sum",
                    pct.alias("tier_percent"), PO.money(pay).alias("order_payout"))


def courier_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery behind the monthly ledger with its tier and per-order payout."""
    facts, couriers = _facts_and_couriers(spark, root)
    return payout_statement(facts, couriers)
