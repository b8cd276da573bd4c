"""Fetch recent deliveries from the API and append them to the raw delivery log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.warehouse_jobs import RAW_DELIVERIES, RAW_SCHEMA, last_id
from ledgerline.sources import rest
from ledgerline.sources.api_pages import DELIVERIES_ENDPOINT
from ledgerline.sources.warehouse import Warehouse

LOOKBACK_DAYS = 7
PAGE_LIMIT = 50
# The raw log and, for fetched rows, the offset of the page that held the record.
FETCHED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("page_offset", T.IntegerType())])


def fetch_recent_deliveries(spark: SparkSession, wh: Warehouse, as_of: _dt.datetime, options: dict[str, str],
                            days: int = LOOKBACK_DAYS) -> DataFrame:
    """Append every delivery ordered since ``as_of`` less ``days``, and return the appended rows.

    The API is read page by page in order of ``delivery_id``; ``options`` name it, as for the
    ``rest_pages`` source.  Ids count on from the log's largest.  A record is appended even if the log holds it
    already: the load takes the latest version.  An error status, or a body that is no array, fails the
    job before anything is appended.  A fetch that is repeated for the same ``as_of`` without
    others between replaces its rows.
    """
    rest.register(spark)
    run = f"fetched-{as_of:%Y%m%dT%H%M%S}"
    stored = wh.read_log(RAW_DELIVERIES, FETCHED_SCHEMA)
    start = last_id(stored.where((F.col("update_ts") != F.lit(as_of)) | F.col("page_offset").isNull()))
    pages = (spark.read.format("rest_pages").options(**options)
             .option("endpoint", DELIVERIES_ENDPOINT).option("limit", str(PAGE_LIMIT))
             .option("sort_field", "delivery_id").option("sort_direction", "asc")
             .option("from", f"{as_of - _dt.timedelta(days=days):%Y-%m-%d %H:%M:%S}").load())
    rows = rest.as_raw_log(pages, start, "page_offset").withColumn("update_ts", F.lit(as_of).cast("timestamp_ntz"))
    wh.append(RAW_DELIVERIES, rows.select(*FETCHED_SCHEMA.fieldNames()), run)
    return wh.read_log(RAW_DELIVERIES, FETCHED_SCHEMA).where(F.col("id") > start)
