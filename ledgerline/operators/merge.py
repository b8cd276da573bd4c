"""Keyed merges on immutable tables.

Parquet has no MERGE or DELETE, so every merge is a plan that produces the whole
new table; the warehouse store then swaps it in atomically.  Winners are chosen by
the staging id with ``min_by`` / ``max_by`` inside one hash aggregate (partial
aggregation on the map side, one shuffle on the key), never by sorting or by
``dropDuplicates``, whose survivor is arbitrary.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH_L = "__in_target"
_MATCH_R = "__in_batch"


def first_by_key(rows: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the smallest ``order_col``.

    Adds ``first_<order_col>`` (that smallest value).
    """
    winner = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("w")
    return (rows.groupBy(key)
            .agg(winner, F.min(order_col).alias(f"first_{order_col}"))
            .select(key, *[F.col("w")[c].alias(c) for c in cols], f"first_{order_col}"))


def latest_by_key(rows: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: values of the row with the largest ``order_col``.

    Adds ``first_<order_col>`` and ``last_<order_col>`` so that a new key can be
    numbered by its first record while taking values from its last.
    """
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("w")
    return (rows.groupBy(key)
            .agg(winner, F.min(order_col).alias(f"first_{order_col}"),
                 F.max(order_col).alias(f"last_{order_col}"))
            .select(key, *[F.col("w")[c].alias(c) for c in cols],
                    f"first_{order_col}", f"last_{order_col}"))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Append batch rows whose key the target lacks; existing rows never change."""
    new_rows = batch.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def upsert_latest(target: DataFrame, batch: DataFrame, keys: list[str],
                  id_col: str = "id", version_col: str | None = None) -> DataFrame:
    """Insert new keys and overwrite matched keys, keeping the target's surrogate id.

    ``batch`` carries the same columns as ``target``; its ``id_col`` is the id a
    new key receives.  A match is detected with marker columns, so a real NULL in
    a value column is copied faithfully.  With ``version_col``, a matched row is only
    overwritten by one of the same or a larger version, so a late re-read never brings back
    older values.
    """
    t = target.withColumn(_MATCH_L, F.lit(True)).alias("t")
    b = batch.withColumn(_MATCH_R, F.lit(True)).alias("b")
    j = t.join(b, on=keys, how="full_outer")
    in_b = F.col(f"b.{_MATCH_R}").isNotNull()
    in_t = F.col(f"t.{_MATCH_L}").isNotNull()
    wins = in_b
    if version_col:
        stale = F.col(f"b.{version_col}") < F.col(f"t.{version_col}")
        wins = in_b & ~F.coalesce(stale, F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == id_col:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.when(wins, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: list[str],
                   update_cols: list[str]) -> DataFrame:
    """Upsert on a composite key, changing only ``update_cols`` of matched rows.

    Unmatched target rows stay as they are; batch-only keys are inserted whole.
    """
    t = target.withColumn(_MATCH_L, F.lit(True)).alias("t")
    b = batch.withColumn(_MATCH_R, F.lit(True)).alias("b")
    j = t.join(b, on=keys, how="full_outer")
    in_t = F.col(f"t.{_MATCH_L}").isNotNull()
    in_b = F.col(f"b.{_MATCH_R}").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*out)


def in_date_range(ts: Column, start: _dt.date, end: _dt.date) -> Column:
    """Inclusive range test on the date part of a timestamp; NULL for a NULL time."""
    return F.to_date(ts).between(F.lit(start), F.lit(end))


def reload_date_range(target: DataFrame, batch: DataFrame, ts_col: str,
                      start: _dt.date, end: _dt.date) -> DataFrame:
    """Replace the target's rows dated in ``[start, end]`` by the batch's rows there.

    Rows outside the range (and rows with a NULL time) stay; batch rows outside
    the range are not loaded; a day of the range without batch rows ends empty.
    Applying the same reload twice gives the same rows.
    """
    keep = target.where(~F.coalesce(in_date_range(F.col(ts_col), start, end), F.lit(False)))
    fresh = batch.where(F.coalesce(in_date_range(F.col(ts_col), start, end), F.lit(False)))
    return keep.unionByName(fresh.select(*target.columns))
