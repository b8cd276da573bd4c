"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_COUNTS = ("rows_before", "inserted", "updated", "deleted", "rows_after")


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of a row's values.  Nulls count, so that a value that moves to another column shows."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Collection[str] = ()) -> DataFrame:
    """One row: rows before and after, and how many keys appeared, vanished or changed a value.

    Only the keys and a hash of each row are compared.  Columns in ``ignore`` may differ.
    """
    values = [c for c in after.columns if c not in keys and c not in ignore]
    old = before.select(*keys, row_hash(values).alias("old"))
    new = after.select(*keys, row_hash(values).alias("new"))
    both = old.join(new, list(keys), "full_outer")
    return both.agg(F.count("old").alias("rows_before"), F.count_if(F.col("old").isNull()).alias("inserted"),
                    F.count_if(F.col("old") != F.col("new")).alias("updated"),
                    F.count_if(F.col("new").isNull()).alias("deleted"), F.count("new").alias("rows_after"))
