"""Order times that no complete fetch of the deliveries API ever covered."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources import tables as TB
from ledgerline.sources.api_pages import DELIVERIES_ENDPOINT

START, END = _dt.datetime(2025, 1, 1), _dt.datetime(2026, 7, 1)
EMPTY_PAGE = r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"


def uncovered(ranges: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """``gap_from, gap_to``: the longest stretches of the period that no range ``since, until`` covers.

    Ranges are sorted within the day they start on; how far earlier days reach is one row a day.
    """
    period = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    # The end of the period closes the last gap.
    close = ranges.sparkSession.range(1).select(period[1].alias("since"), period[1].alias("until"))
    rows = (ranges.where("until > since").select(F.greatest("since", period[0]).alias("since"), "until")
            .where(F.col("since") < period[1]).unionByName(close)
            .groupBy("since").agg(F.max("until").alias("until")).withColumn("day", F.to_date("since")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(F.max("until").alias("until")).select("day", F.max("until").over(earlier).alias("reached"))
    same_day = Window.partitionBy("day").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("reached", F.max("until").over(same_day), period[0])
    return rows.join(days, "day").select(reached.alias("gap_from"), F.col("since").alias("gap_to")).where("gap_from < gap_to")


def complete_fetches(pages: DataFrame) -> DataFrame:
    """``since, until`` of every delivery fetch that went on to an empty page; times after it are not covered."""
    done = (F.col("endpoint") == DELIVERIES_ENDPOINT) & (F.col("http_status") == 200) & F.col("body").rlike(EMPTY_PAGE)
    return pages.where(done).select(F.coalesce("range_from", F.lit(_dt.datetime.min.replace(year=1900)).cast("timestamp_ntz")).alias("since"),
                                    F.least("range_to", "fetched_at").alias("until"))


def delivery_fetch_gaps(spark: SparkSession, root: str, start: _dt.datetime = START, end: _dt.datetime = END) -> DataFrame:
    """Stretches of the period that should be fetched again."""
    return uncovered(complete_fetches(TB.read_table(spark, root, TB.API_PAGES)), start, end)


# Reference SQL (DuckDB dialect); tests compare it with ``delivery_fetch_gaps``.
DELIVERY_FETCH_GAPS_SQL = """
WITH ranges AS (
  SELECT greatest(coalesce(range_from, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS since,
         least(range_to, fetched_at) AS until
  FROM api_pages
  WHERE endpoint = '/deliveries' AND http_status = 200 AND regexp_full_match(body, '[ \\t\\r\\n]*\\[[ \\t\\r\\n]*\\][ \\t\\r\\n]*')
    AND (range_from IS NULL OR least(range_to, fetched_at) > range_from)),
ordered AS (
  SELECT since, max(until) OVER (ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM (SELECT * FROM ranges WHERE since < TIMESTAMP '2026-07-01'
        UNION ALL SELECT TIMESTAMP '2026-07-01', TIMESTAMP '2026-07-01'))
SELECT greatest(reached, TIMESTAMP '2025-01-01') AS gap_from, since AS gap_to
FROM ordered WHERE since > greatest(reached, TIMESTAMP '2025-01-01')
"""
