"""Statistics operators that stay distributed under heavy key skew.

One courier can hold a tenth of all deliveries, so no operator here collects a
group's rows into one task:

* ``exact_rank_values`` finds exact nearest-rank percentiles by counting
  refinement: value counts per coarse bucket, then exact values only inside the
  bucket that holds each wanted rank.  Every step is a ``groupBy(...).count()``
  with partial aggregation; the shuffled volume is bounded by distinct buckets and
  values, not by rows.
* ``sessionize`` splits each key's time-ordered rows into gap-separated sessions
  with windows partitioned by key *and day*, stitching days together through one
  row per key and day.
* ``open_spans`` counts the intervals open at any moment, in the same two levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BUCKET_BITS = 20  # coarse buckets of 2**20 units (about a second of microseconds)


def exact_rank_values(df: DataFrame, keys: list[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Per group of ``keys``: ``n`` and, for each name in ``probs``, the value at
    sorted position ``ceil(p * n)`` (positions from 1) of the long column ``value``.
    """
    vals = df.select(*keys, F.col(value).cast("long").alias("v")).where(F.col("v").isNotNull())
    coarse = (vals.groupBy(*keys, F.shiftright("v", _BUCKET_BITS).alias("b"))
              .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*keys).orderBy("b")
    cum = coarse.select(*keys, "b", "c",
                        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                        F.sum("c").over(Window.partitionBy(*keys)).alias("n"))
    wanted = []
    for name, p in probs.items():
        rank = F.greatest(F.ceil(F.col("n") * F.lit(p)), F.lit(1)).cast("long")
        wanted.append(cum.where((F.col("cum") >= rank) & (F.col("cum") - F.col("c") < rank))
                      .select(*keys, "b", "n", F.lit(name).alias("q"),
                              (rank - (F.col("cum") - F.col("c"))).alias("k")))
    targets = wanted[0]
    for t in wanted[1:]:
        targets = targets.unionByName(t)
    chosen = targets.select(*keys, "b").distinct()
    fine = (vals.withColumn("b", F.shiftright("v", _BUCKET_BITS))
            .join(chosen, [*keys, "b"], "left_semi")
            .groupBy(*keys, "b", "v").agg(F.count(F.lit(1)).alias("c")))
    wv = Window.partitionBy(*keys, "b").orderBy("v")
    fine_cum = fine.select(*keys, "b", "v", "c",
                           F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    hit = (targets.join(fine_cum, [*keys, "b"])
           .where((F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("c") < F.col("k")))
           .select(*keys, "n", "q", "v"))
    return (hit.groupBy(*keys, "n").pivot("q", list(probs)).agg(F.first("v")))


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """Add ``session_start``: the first ``ts`` of the row's session within ``key``.

    A session starts at a key's first row and wherever ``ts`` exceeds the previous
    row's ``ts`` by more than ``gap_minutes`` (equal times share a session).
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = df.withColumn("__day", F.to_date(F.col(ts)))
    day_w = Window.partitionBy(key, "__day").orderBy(ts)
    rows = rows.withColumn("__prev", F.lag(ts).over(day_w))
    # one row per key and day: the previous active day's last time
    days = rows.groupBy(key, "__day").agg(F.max(ts).alias("__last"))
    kw = Window.partitionBy(key).orderBy("__day")
    days = days.withColumn("__prev_day_last", F.lag("__last").over(kw))
    rows = rows.join(days.select(key, "__day", "__prev_day_last"), [key, "__day"])
    prev = F.coalesce(F.col("__prev"), F.col("__prev_day_last"))
    is_start = prev.isNull() | (F.col(ts) > prev + gap)
    rows = rows.withColumn("__start_ts", F.when(is_start, F.col(ts)))
    # a range frame takes in rows with the same time, so tied rows always see a
    # start among them whatever order the sort gives ties
    rows = rows.withColumn("__in_day", F.max("__start_ts").over(
        day_w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    # the latest session start of each day, carried forward to later days
    starts = rows.groupBy(key, "__day").agg(F.max("__start_ts").alias("__day_start"))
    starts = starts.withColumn("__carry", F.max("__day_start").over(
        kw.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(starts.select(key, "__day", "__carry"), [key, "__day"])
    return rows.withColumn("session_start", F.coalesce(F.col("__in_day"), F.col("__carry"))).drop(
        "__day", "__prev", "__prev_day_last", "__start_ts", "__in_day", "__carry")


def open_spans(steps: DataFrame, keys: list[str], at: str, change: str) -> DataFrame:
    """How many intervals are open from each moment of change to the next one of its group.

    ``steps`` holds +1 where an interval starts and -1 where it ends.  Returns ``keys``,
    ``at``, ``n_open`` and ``span_us``, the microseconds to the group's next moment (null
    after the last).  Windows run within a day; days pass on their count by one row each.
    """
    moments = (steps.groupBy(*keys, at).agg(F.sum(change).alias("__change"))
               .withColumn("__day", F.to_date(at)))
    in_days = Window.partitionBy(*keys).orderBy("__day")
    days = (moments.groupBy(*keys, "__day").agg(F.sum("__change").alias("__total"), F.min(at).alias("__first"))
            .select(*keys, "__day", F.lead("__first").over(in_days).alias("__next_day"),
                    (F.sum("__total").over(in_days) - F.col("__total")).alias("__before")))
    in_day = Window.partitionBy(*keys, "__day").orderBy(at)
    following = F.coalesce(F.lead(at).over(in_day), F.col("__next_day"))
    return moments.join(days, [*keys, "__day"]).select(
        *keys, at, (F.col("__before") + F.sum("__change").over(in_day)).alias("n_open"),
        micros_between(F.col(at), following).alias("span_us"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``)."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")
