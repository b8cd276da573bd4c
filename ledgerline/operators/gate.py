"""The referential prefix gate of the delivery load.

Deliveries load in staging-id order up to the first readable row that names a
courier the dimension does not know yet.  That row and every later row wait for
the next run, valid or not, so the fact table never references an unknown
courier and the checkpoint never jumps over a waiting row.

The blocker is one distributed aggregate: an anti join against the dimension,
then ``min(id)`` with partial aggregation per task.  Only the two scalars reach
the driver, and the rest of the load filters on ``id < blocker`` as a literal,
which the Parquet scan receives as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Blocker:
    id: int | None
    key: str | None


def find_blocker(rows: DataFrame, known: DataFrame, key: str,
                 order_col: str = "id") -> Blocker:
    """Smallest ``order_col`` among rows whose non-null ``key`` is not in ``known``."""
    candidates = rows.where(F.col(key).isNotNull()).select(order_col, key)
    unknown = candidates.join((known.select(key).distinct()),
                              on=key, how="left_anti")
    r = unknown.agg(F.min(order_col).alias("b"), F.min_by(key, order_col).alias("k")).first()
    return Blocker(None if r is None or r["b"] is None else int(r["b"]),
                   None if r is None else r["k"])


def before(rows: DataFrame, blocker: Blocker, order_col: str = "id") -> DataFrame:
    """Rows that pass the gate."""
    return rows if blocker.id is None else rows.where(F.col(order_col) < F.lit(blocker.id))
