"""Restaurant-side jobs: the settlement report, its merge and checks on the order star."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import merge
from ledgerline.operators import quality as Q
from ledgerline.plans import marts as M
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import Warehouse

SETTLEMENT_TABLE = "dm_settlement_report"


def _star(spark: SparkSession, root: str):
    return (TB.read_table(spark, root, TB.RESTAURANT_VERSIONS),
            TB.read_table(spark, root, TB.ORDER_HEADS),
            TB.read_table(spark, root, TB.ORDER_LINES),
            TB.read_table(spark, root, TB.TIME_POINTS))


def settlement(spark: SparkSession, root: str, as_of: _dt.datetime = M.DEFAULT_AS_OF) -> DataFrame:
    return M.restaurant_settlement(*_star(spark, root), as_of=as_of)


def merge_settlement(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a fresh settlement into a stored report on (restaurant, date).

    Matched keys take the batch's six measures and keep the stored name; new keys
    are inserted with their own name; stored keys absent from the batch survive.
    """
    return merge.upsert_columns(target.select(*M.SETTLEMENT_COLUMNS),
                                batch.select(*M.SETTLEMENT_COLUMNS),
                                list(M.SETTLEMENT_KEYS), list(M.SETTLEMENT_MEASURES))


def publish_settlement(spark: SparkSession, batch: DataFrame,
                       warehouse: Warehouse | None = None,
                       check: bool = True) -> tuple[Warehouse, int]:
    """Check the batch; when clean, merge it into the stored report and commit.

    Returns the warehouse and the number of batch rows breaking a constraint; a
    batch with violations is not written.
    """
    wh = warehouse or Warehouse(spark, scratch_path(spark, "warehouse"))
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)  # checked, then written: computed once
    try:
        broken = Q.violating_row_count(kept, M.SETTLEMENT_CONSTRAINTS) if check else 0
        if broken == 0:
            merged = (merge_settlement(wh.read(SETTLEMENT_TABLE), kept)
                      if wh.has(SETTLEMENT_TABLE) else kept)
            wh.commit({SETTLEMENT_TABLE: merged})
    finally:
        kept.unpersist()
    return wh, broken


def restaurant_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Daily settlement per active restaurant version, checked and upserted.

    The computed rows are returned even when the write is refused (a group whose
    lines all lack a bonus payment has NULL sums, which the report forbids).
    """
    batch = settlement(spark, root)
    wh, broken = publish_settlement(spark, batch)
    return wh.read(SETTLEMENT_TABLE) if broken == 0 else batch


def settlement_merge(spark: SparkSession, target: DataFrame, batch: DataFrame) -> DataFrame:
    """Store ``target`` as the report, merge ``batch`` into it, return the stored result."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.commit({SETTLEMENT_TABLE: target.select(*M.SETTLEMENT_COLUMNS)})
    wh, _ = publish_settlement(spark, batch, wh, check=False)
    return wh.read(SETTLEMENT_TABLE)


def restaurant_monthly_settlement(spark: SparkSession, root: str) -> DataFrame:
    """The daily settlement rolled up to calendar months per restaurant version."""
    daily = settlement(spark, root)
    money = ["orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
             "order_processing_fee", "restaurant_reward_sum"]
    return (daily.groupBy("restaurant_id", "restaurant_name",
                          F.year("settlement_date").alias("settlement_year"),
                          F.month("settlement_date").alias("settlement_month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("orders_count").cast("long").alias("orders_count"),
                 *[F.sum(c).cast("decimal(29,5)").alias(c) for c in money]))


def _order_dates(spark: SparkSession, root: str) -> DataFrame:
    tp = TB.read_table(spark, root, TB.TIME_POINTS)
    return (tp.select(F.col("id").alias("timestamp_id"), "date", "ts"))


def restaurant_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant and month: orders by status and the share cancelled."""
    versions = TB.read_table(spark, root, TB.RESTAURANT_VERSIONS).select(
        F.col("id").alias("version_id"), F.col("restaurant_id").alias("restaurant_key"))
    orders = TB.read_table(spark, root, TB.ORDER_HEADS).select(
        F.col("restaurant_id").alias("version_id"), "timestamp_id", "order_status")
    j = (orders.join(versions, "version_id")
         .join(_order_dates(spark, root), "timestamp_id"))
    g = (j.groupBy("restaurant_key", F.year("date").alias("order_year"),
                   F.month("date").alias("order_month"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.count_if(F.col("order_status") == F.lit("CLOSED")).alias("closed"),
              F.count_if(F.col("order_status") == F.lit("CANCELLED")).alias("cancelled")))
    return g.withColumn("cancel_share", F.col("cancelled").cast("double") / F.col("orders"))


EXPIRED_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


def expired_version_orders(spark: SparkSession, root: str,
                           as_of: _dt.datetime = EXPIRED_AS_OF) -> DataFrame:
    """Closed orders with lines that belong to versions no longer active at ``as_of``."""
    versions = (TB.read_table(spark, root, TB.RESTAURANT_VERSIONS)
                .where(F.col("active_to") <= F.lit(as_of))
                .select(F.col("id").alias("version_id"), F.col("restaurant_id").alias("restaurant_key"),
                        "restaurant_name", "active_to"))
    orders = (TB.read_table(spark, root, TB.ORDER_HEADS)
              .where(F.col("order_status") == F.lit("CLOSED"))
              .select(F.col("id").alias("order_id"), F.col("restaurant_id").alias("version_id")))
    per_order = (TB.read_table(spark, root, TB.ORDER_LINES).groupBy("order_id")
                 .agg(F.sum("total_sum").alias("total")))
    j = orders.join(versions, "version_id").join(per_order, "order_id")
    return (j.groupBy("version_id", "restaurant_key", "restaurant_name", "active_to")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total").cast("decimal(29,5)").alias("total_sum"))
            .withColumnRenamed("version_id", "restaurant_id"))


def settlement_reconciliation(spark: SparkSession, root: str,
                              as_of: _dt.datetime = M.DEFAULT_AS_OF) -> DataFrame:
    """Per restaurant and day: the settled total against all closed orders' lines.

    The settlement leaves out versions that expired by ``as_of``, so on a correct day the
    difference equals ``expired_total``.
    """
    versions, orders, lines, _ = _star(spark, root)
    keys = versions.select(F.col("id").alias("version_id"), F.col("restaurant_id").alias("restaurant_key"),
                           (F.col("active_to") <= F.lit(as_of)).alias("expired"))
    closed = (orders.where(F.col("order_status") == F.lit("CLOSED"))
              .select(F.col("id").alias("order_id"), F.col("restaurant_id").alias("version_id"), "timestamp_id"))
    ordered = (lines.select("order_id", "total_sum").join(closed, "order_id")
               .join(_order_dates(spark, root), "timestamp_id")
               .groupBy("version_id", F.col("date").alias("settlement_date"))
               .agg(F.sum("total_sum").alias("total")))
    settled = settlement(spark, root, as_of).select(
        F.col("restaurant_id").alias("version_id"), "settlement_date", F.col("orders_total_sum").alias("settled"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(29,5)")

    return (ordered.join(settled, ["version_id", "settlement_date"], "left").join(keys, "version_id")
            .groupBy("restaurant_key", "settlement_date")
            .agg(total(F.col("settled")).alias("settlement_total"), total(F.col("total")).alias("lines_total"),
                 total(F.when(F.col("expired"), F.col("total"))).alias("expired_total"))
            .withColumn("difference", (F.col("lines_total") - F.col("settlement_total")).cast("decimal(30,5)")))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no product lines and so never reach the settlement."""
    orders = TB.read_table(spark, root, TB.ORDER_HEADS)
    lines = TB.read_table(spark, root, TB.ORDER_LINES).select(F.col("order_id").alias("id"))
    return (orders.join(lines, "id", "left_anti")
            .select(F.col("id").alias("order_id"), "order_key", "restaurant_id", "order_status"))


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Product lines repeated within an order under different line ids."""
    lines = TB.read_table(spark, root, TB.ORDER_LINES)
    keys = ["order_id", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]
    # groupBy treats NULL bonus_payment values as equal, as the repeat rule requires
    g = (lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                  F.min("id").alias("first_line_id"))
         .where(F.col("copies") > 1))
    return g.select("order_id", "product_id", "first_line_id", "copies",
                    (F.col("total_sum") * (F.col("copies") - 1)).cast("decimal(29,5)")
                    .alias("extra_total"))


def product_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month: closed-order count, quantity and revenue."""
    orders = (TB.read_table(spark, root, TB.ORDER_HEADS)
              .where(F.col("order_status") == F.lit("CLOSED"))
              .select(F.col("id").alias("order_id"), "timestamp_id"))
    lines = TB.read_table(spark, root, TB.ORDER_LINES).select(
        "order_id", "product_id", "count", "total_sum", "bonus_payment")
    j = lines.join(orders, "order_id").join(_order_dates(spark, root), "timestamp_id")
    return (j.groupBy("product_id", F.year("date").alias("order_year"),
                      F.month("date").alias("order_month"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("count").cast("long").alias("quantity"),
                 F.sum("total_sum").cast("decimal(29,5)").alias("revenue"),
                 F.sum("bonus_payment").cast("decimal(29,5)").alias("bonus_paid")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of products in one closed order: how often, and how much more often than by chance."""
    closed = TB.read_table(spark, root, TB.ORDER_HEADS).where("order_status = 'CLOSED'").select(F.col("id").alias("order_id"))
    baskets = TB.read_table(spark, root, TB.ORDER_LINES).join(closed, "order_id").select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(p)) for p in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


AS_OF_INSTANT = _dt.datetime(2025, 9, 1, 0, 0, 0)


def restaurant_as_of(spark: SparkSession, root: str,
                     t: _dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """The restaurant dimension as it stood at instant ``t``."""
    v = TB.read_table(spark, root, TB.RESTAURANT_VERSIONS)
    return (v.where((F.col("active_from") <= F.lit(t)) & (F.lit(t) < F.col("active_to")))
            .select(F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key"),
                    "restaurant_name"))


def order_version_check(spark: SparkSession, root: str) -> DataFrame:
    """Per order: whether the restaurant version it names was valid at the order time.

    The valid version of the same restaurant is found by an equi-join on the
    restaurant's business key (versions per restaurant are few), then a range
    filter on validity -- no cross product of orders and versions.
    """
    versions = TB.read_table(spark, root, TB.RESTAURANT_VERSIONS)
    named = (versions.select(
        F.col("id").alias("named_id"), F.col("restaurant_id").alias("restaurant_key"),
        F.col("active_from").alias("n_from"), F.col("active_to").alias("n_to")))
    candidates = (versions.select(
        F.col("id").alias("cand_id"), F.col("restaurant_id").alias("cand_key"),
        F.col("active_from").alias("c_from"), F.col("active_to").alias("c_to")))
    orders = TB.read_table(spark, root, TB.ORDER_HEADS).select(
        F.col("id").alias("order_id"), F.col("restaurant_id").alias("named_id"), "timestamp_id")
    o = (orders.join(_order_dates(spark, root), "timestamp_id", "left")
         .join(named, "named_id", "left"))
    valid = o.join(candidates, (F.col("restaurant_key") == F.col("cand_key"))
                   & (F.col("c_from") <= F.col("ts")) & (F.col("ts") < F.col("c_to")), "left")
    return (valid.groupBy("order_id", "restaurant_key", "named_id", "ts", "n_from", "n_to")
            .agg(F.min("cand_id").alias("valid_version_id"))
            .select("order_id", "restaurant_key", "valid_version_id",
                    F.coalesce((F.col("n_from") <= F.col("ts")) & (F.col("ts") < F.col("n_to")),
                               F.lit(False)).alias("matches")))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states what the job of the same name returns; tests compare the two.

RESTAURANT_SETTLEMENT_SQL = """
SELECT v.id AS restaurant_id, v.restaurant_name, t.date AS settlement_date,
       CAST(count(DISTINCT o.id) AS INTEGER) AS orders_count,
       CAST(sum(l.total_sum) AS DECIMAL(19,5)) AS orders_total_sum,
       CAST(sum(l.bonus_payment) AS DECIMAL(19,5)) AS orders_bonus_payment_sum,
       CAST(sum(l.bonus_grant) AS DECIMAL(19,5)) AS orders_bonus_granted_sum,
       CAST(sum(l.total_sum * 0.25) AS DECIMAL(19,5)) AS order_processing_fee,
       CAST(sum(l.total_sum - l.total_sum * 0.25 - l.bonus_payment) AS DECIMAL(19,5))
           AS restaurant_reward_sum
FROM restaurant_versions v
JOIN order_heads o ON o.restaurant_id = v.id
JOIN order_lines l ON l.order_id = o.id
JOIN time_points t ON t.id = o.timestamp_id
WHERE v.active_to > TIMESTAMP '2026-07-01 00:00:00' AND o.order_status = 'CLOSED'
GROUP BY v.id, v.restaurant_name, t.date
"""

RESTAURANT_MONTHLY_SETTLEMENT_SQL = """
WITH daily AS (""" + RESTAURANT_SETTLEMENT_SQL + """)
SELECT restaurant_id, restaurant_name,
       CAST(year(settlement_date) AS INTEGER) AS settlement_year,
       CAST(month(settlement_date) AS INTEGER) AS settlement_month,
       count(*) AS days, CAST(sum(orders_count) AS BIGINT) AS orders_count,
       CAST(sum(orders_total_sum) AS DECIMAL(29,5)) AS orders_total_sum,
       CAST(sum(orders_bonus_payment_sum) AS DECIMAL(29,5)) AS orders_bonus_payment_sum,
       CAST(sum(orders_bonus_granted_sum) AS DECIMAL(29,5)) AS orders_bonus_granted_sum,
       CAST(sum(order_processing_fee) AS DECIMAL(29,5)) AS order_processing_fee,
       CAST(sum(restaurant_reward_sum) AS DECIMAL(29,5)) AS restaurant_reward_sum
FROM daily GROUP BY ALL
"""

RESTAURANT_CANCELLATION_RATE_SQL = """
SELECT v.restaurant_id AS restaurant_key, CAST(year(t.date) AS INTEGER) AS order_year,
       CAST(month(t.date) AS INTEGER) AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE o.order_status = 'CLOSED') AS closed,
       count(*) FILTER (WHERE o.order_status = 'CANCELLED') AS cancelled,
       CAST(count(*) FILTER (WHERE o.order_status = 'CANCELLED') AS DOUBLE) / count(*) AS cancel_share
FROM order_heads o JOIN restaurant_versions v ON v.id = o.restaurant_id
JOIN time_points t ON t.id = o.timestamp_id
GROUP BY ALL
"""

EXPIRED_VERSION_ORDERS_SQL = """
SELECT v.id AS restaurant_id, v.restaurant_id AS restaurant_key, v.restaurant_name, v.active_to,
       count(DISTINCT o.id) AS orders, CAST(sum(l.total_sum) AS DECIMAL(29,5)) AS total_sum
FROM restaurant_versions v JOIN order_heads o ON o.restaurant_id = v.id
JOIN order_lines l ON l.order_id = o.id
WHERE o.order_status = 'CLOSED' AND v.active_to <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY ALL
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT o.id AS order_id, o.order_key, o.restaurant_id, o.order_status
FROM order_heads o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, min(id) AS first_line_id, count(*) AS copies,
       CAST(total_sum * (count(*) - 1) AS DECIMAL(29,5)) AS extra_total
FROM order_lines
GROUP BY order_id, product_id, count, price, total_sum, bonus_payment, bonus_grant
HAVING count(*) > 1
"""

PRODUCT_MONTHLY_REVENUE_SQL = """
SELECT l.product_id, CAST(year(t.date) AS INTEGER) AS order_year,
       CAST(month(t.date) AS INTEGER) AS order_month, count(DISTINCT o.id) AS orders,
       CAST(sum(l.count) AS BIGINT) AS quantity, CAST(sum(l.total_sum) AS DECIMAL(29,5)) AS revenue,
       CAST(sum(l.bonus_payment) AS DECIMAL(29,5)) AS bonus_paid
FROM order_lines l JOIN order_heads o ON o.id = l.order_id
JOIN time_points t ON t.id = o.timestamp_id
WHERE o.order_status = 'CLOSED'
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN order_heads o ON o.id = l.order_id
                 WHERE o.order_status = 'CLOSED'),
counts AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(ca.orders) * any_value(cb.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

RESTAURANT_AS_OF_SQL = """
SELECT id AS restaurant_id, restaurant_id AS restaurant_key, restaurant_name
FROM restaurant_versions
WHERE active_from <= TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-01 00:00:00' < active_to
"""

ORDER_VERSION_CHECK_SQL = """
SELECT o.id AS order_id, n.restaurant_id AS restaurant_key,
       (SELECT min(c.id) FROM restaurant_versions c
         WHERE c.restaurant_id = n.restaurant_id AND c.active_from <= t.ts AND t.ts < c.active_to)
           AS valid_version_id,
       coalesce(n.active_from <= t.ts AND t.ts < n.active_to, false) AS matches
FROM order_heads o LEFT JOIN time_points t ON t.id = o.timestamp_id
LEFT JOIN restaurant_versions n ON n.id = o.restaurant_id
"""

SETTLEMENT_RECONCILIATION_SQL = """
WITH closed AS (
    SELECT v.restaurant_id AS restaurant_key, t.date AS settlement_date, l.total_sum,
           v.active_to <= TIMESTAMP '2026-07-01' AS expired
    FROM order_lines l
    JOIN order_heads o ON o.id = l.order_id AND o.order_status = 'CLOSED'
    JOIN restaurant_versions v ON v.id = o.restaurant_id
    JOIN time_points t ON t.id = o.timestamp_id
)
SELECT restaurant_key, settlement_date,
       coalesce(sum(total_sum) FILTER (NOT expired), 0) AS settlement_total,
       sum(total_sum) AS lines_total,
       coalesce(sum(total_sum) FILTER (expired), 0) AS expired_total,
       lines_total - settlement_total AS difference
FROM closed
GROUP BY ALL
"""
