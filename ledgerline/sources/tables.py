"""Reading the warehouse's input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COURIER_LOG = "courier_log"
DELIVERY_LOG = "delivery_log"
API_PAGES = "api_pages"
RESTAURANT_VERSIONS = "restaurant_versions"
ORDER_HEADS = "order_heads"
ORDER_LINES = "order_lines"
TIME_POINTS = "time_points"
WORKFLOW_SETTINGS = "workflow_settings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``.

    Only the columns and rows a plan needs are read: Catalyst prunes columns and
    pushes filters into the Parquet scan.
    """
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Give parse-heavy work at least one partition per core.

    A large log arrives as many files and splits, and this is a no-op; a log held
    in a few large row groups would otherwise be parsed by a few tasks only, so it
    is dealt round-robin over the cores first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw log (``id, object_value, update_ts``) spread over the cores."""
    return spread(read_table(spark, root, name))
