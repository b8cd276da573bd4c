"""Incremental loads from the raw logs into the courier dimension and delivery facts.

Both loads resume from the id checkpoint of their workflow, work on the whole
backlog above it as one distributed plan, and return the new tables plus the new
checkpoint.  Only scalars (blocker, checkpoint, counts) reach the driver.

Surrogate ids: a new courier or delivery takes the log id of its first accepted
raw row.  Log ids are unique and follow arrival order, so the surrogate ids are
unique, increase with first acceptance, are stable on replay and never need a
global numbering pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import payloads as P
from ledgerline.operators import gate, merge
from ledgerline.plans import checkpoints as C
from ledgerline.sources import tables as TB

TS = T.TimestampNTZType()

COURIER_DIM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("courier_id", T.StringType()),
    T.StructField("courier_name", T.StringType()),
    T.StructField("active_from", TS),
    T.StructField("active_to", TS),
])

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("courier_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_ts", TS),
    T.StructField("delivery_ts", TS),
    T.StructField("rate", T.IntegerType()),
    T.StructField("sum", P.MONEY),
    T.StructField("tip_sum", P.MONEY),
])

# The stored facts also keep the log id that each row's values came from.
VERSION = "version_id"
STORED_FACT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField(VERSION, T.LongType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("object_value", T.StringType()),
    T.StructField("update_ts", TS),
])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass
class CourierLoad:
    dimension: DataFrame
    added: DataFrame
    quarantine: DataFrame
    checkpoint: int
    start: int


@dataclass
class DeliveryLoad:
    facts: DataFrame
    batch: DataFrame
    quarantine: DataFrame
    blocker: gate.Blocker
    waiting_rows: int
    checkpoint: int
    start: int
    parsed: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted parse of the batch once its outputs are written."""
        if self.parsed is not None:
            self.parsed.unpersist()


def _max_id(rows: DataFrame) -> int | None:
    r = rows.agg(F.max("id")).first()[0]
    return None if r is None else int(r)


def load_couriers(raw: DataFrame, dimension: DataFrame, last_loaded_id: int) -> CourierLoad:
    """Add unseen couriers from raw rows above the checkpoint; first record wins.

    Unreadable or incomplete payloads are quarantined with their log id and never
    block later rows of the same courier.  The checkpoint covers every processed
    row, quarantined ones included.
    """
    batch = raw.where(F.col("id") > F.lit(last_loaded_id))
    parsed = P.parse_couriers(batch, keep_text=True)
    accepted = parsed.where("valid")
    firsts = merge.first_by_key(accepted, "courier_id", "id",
                                ["courier_name", "active_from", "active_to"])
    added = (firsts.join((dimension.select("courier_id")),
                         "courier_id", "left_anti")
             .select(F.col("first_id").alias("id"), "courier_id", "courier_name",
                     "active_from", "active_to"))
    new_dim = dimension.select(*COURIER_DIM_SCHEMA.fieldNames()).unionByName(added)
    quarantine = parsed.where(~F.col("valid")).select(
        "id", F.col("status").alias("reason"), "object_value", "update_ts")
    top = _max_id(batch)
    return CourierLoad(new_dim, added, quarantine,
                       last_loaded_id if top is None else top, last_loaded_id)


def load_deliveries(raw: DataFrame, couriers: DataFrame, facts: DataFrame | None,
                    last_loaded_id: int, persist: bool = False) -> DeliveryLoad:
    """Upsert delivery facts from raw rows above the checkpoint, up to the blocker.

    The blocker is the first readable row naming an unknown courier; it and all
    later rows wait.  Earlier unreadable or invalid rows are quarantined.  Per
    delivery the largest-id accepted row gives every value; an existing fact keeps
    its surrogate id.  The checkpoint is the largest id below the blocker.
    ``facts=None`` loads into an empty table (no merge join is planned).  Facts that
    carry a ``version_id`` keep values of a later log row.

    With ``persist`` the typed batch is kept (memory, spilling to disk) so that
    facts and quarantine, written as separate tables, parse the log only once;
    only a bad row keeps its payload text.  Call ``release()`` after writing.
    """
    batch = raw.where(F.col("id") > F.lit(last_loaded_id))
    if persist:
        # one parse of the batch serves the blocker, the facts and the quarantine
        typed = P.parse_deliveries(batch, keep_text=True)
        typed = typed.withColumn("object_value", F.when(~F.col("valid"), F.col("object_value")))
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
        keys = typed.where("readable").select("id", "courier_id")
    else:
        typed = None
        keys = P.readable_courier_keys(batch).where("readable")
    blocker = gate.find_blocker(keys, couriers, "courier_id")
    if typed is not None:
        parsed = gate.before(typed, blocker)
    else:
        parsed = P.parse_deliveries(gate.before(batch, blocker), keep_text=True)
        parsed = parsed.withColumn("object_value",
                                   F.when(~F.col("valid"), F.col("object_value")))
    accepted = parsed.where("valid")
    value_cols = [c for c in P.FACT_FIELDS if c != "delivery_id"]
    latest = merge.latest_by_key(accepted, "delivery_id", "id", value_cols)
    batch_facts = latest.select(F.col("first_id").alias("id"), "delivery_id", *value_cols,
                                F.col("last_id").alias(VERSION))
    new_facts = batch_facts
    if facts is not None:
        new_facts = merge.upsert_latest(facts, batch_facts, ["delivery_id"],
                                        version_col=VERSION if VERSION in facts.columns else None)
    new_facts = new_facts.select(*FACT_SCHEMA.fieldNames())
    quarantine = parsed.where(~F.col("valid")).select(
        "id", F.col("status").alias("reason"), "object_value", "update_ts")
    counted = typed if typed is not None else batch
    if blocker.id is None:
        top, waiting = _max_id(counted), 0
    else:
        r = counted.agg(F.max(F.when(F.col("id") < blocker.id, F.col("id"))).alias("top"),
                        F.count_if(F.col("id") >= blocker.id).alias("waiting")).first()
        top, waiting = r["top"], int(r["waiting"])
    return DeliveryLoad(new_facts, batch_facts, quarantine, blocker, waiting,
                        last_loaded_id if top is None else int(top), last_loaded_id, typed)


# -- loads over a folder of input tables ---------------------------------------

def courier_load_from(spark: SparkSession, root: str,
                      dimension: DataFrame | None = None) -> CourierLoad:
    settings = TB.read_table(spark, root, TB.WORKFLOW_SETTINGS)
    start = C.read_checkpoint(settings, C.COURIERS_WORKFLOW)
    dim = dimension if dimension is not None else empty(spark, COURIER_DIM_SCHEMA)
    return load_couriers(TB.read_log(spark, root, TB.COURIER_LOG), dim, start)


def delivery_load_from(spark: SparkSession, root: str, couriers: DataFrame | None = None,
                       facts: DataFrame | None = None) -> DeliveryLoad:
    settings = TB.read_table(spark, root, TB.WORKFLOW_SETTINGS)
    start = C.read_checkpoint(settings, C.DELIVERIES_WORKFLOW)
    if couriers is None:
        couriers = courier_load_from(spark, root).dimension
    return load_deliveries(TB.read_log(spark, root, TB.DELIVERY_LOG), couriers, facts, start)


def courier_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The courier dimension loaded from the stored checkpoint into an empty table."""
    return courier_load_from(spark, root).dimension


def delivery_facts(spark: SparkSession, root: str) -> DataFrame:
    """The delivery facts after loading couriers, then deliveries, from the stored checkpoints."""
    return delivery_load_from(spark, root).facts
