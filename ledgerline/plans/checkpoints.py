"""Load checkpoints: one JSON settings document per workflow key.

``last_loaded_id`` is the largest raw-log id a load has processed; -1 means
nothing loaded yet.  The settings table is tiny, fixed-size state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COURIERS_WORKFLOW = "couriers_raw_to_dds"
DELIVERIES_WORKFLOW = "deliveries_raw_to_dds"

SETTINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("workflow_key", T.StringType()),
    T.StructField("workflow_settings", T.StringType()),
])


def last_loaded_ids(settings: DataFrame) -> DataFrame:
    """``workflow_key, last_loaded_id`` for every settings row that holds one."""
    return settings.select(
        "workflow_key",
        F.get_json_object("workflow_settings", "$.last_loaded_id").try_cast("bigint")
        .alias("last_loaded_id"))


def read_checkpoint(settings: DataFrame, workflow_key: str) -> int:
    """The stored ``last_loaded_id`` of one workflow, -1 when there is none."""
    r = (last_loaded_ids(settings).where(F.col("workflow_key") == F.lit(workflow_key))
         .agg(F.max("last_loaded_id").alias("v")).first())
    return -1 if r is None or r["v"] is None else int(r["v"])


def store_checkpoints(spark: SparkSession, settings: DataFrame,
                      values: dict[str, int]) -> DataFrame:
    """Upsert the document ``{"last_loaded_id": N}`` per workflow key.

    Rows of other keys stay untouched; a key not yet stored gets the next id.
    """
    if not values:
        return settings
    existing = {r["workflow_key"] for r in settings.select("workflow_key").collect()}
    next_id = (settings.agg(F.max("id")).first()[0] or 0) + 1
    rows = []
    for key in sorted(values):
        new_id = None
        if key not in existing:
            new_id, next_id = next_id, next_id + 1
        rows.append((key, new_id, int(values[key])))
    upd = spark.createDataFrame(rows, "workflow_key string, new_row_id bigint, loaded bigint")
    doc = F.to_json(F.struct(F.col("u.loaded").alias("last_loaded_id")))
    t = settings.alias("t").join(F.broadcast(upd).alias("u"), "workflow_key", "full_outer")
    return t.select(
        F.coalesce(F.col("t.id"), F.col("u.new_row_id")).alias("id"),
        "workflow_key",
        F.when(F.col("u.loaded").isNull(), F.col("t.workflow_settings"))
        .otherwise(doc).alias("workflow_settings"))
