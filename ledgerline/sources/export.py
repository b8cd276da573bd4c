"""Reading and writing warehouse tables in an external relational database (JDBC).

Writes go through Spark's JDBC sink in parallel, one connection per task, in
batches; reads split the table on a numeric column into ``num_partitions``
ranges so that executors fetch in parallel.  Connection details are reader and
writer options (URL, user, password, driver); nothing is looked up here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "overwrite", batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``mode`` overwrite replaces it, append adds rows."""
    out = df.repartition(num_partitions) if num_partitions else df
    (out.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into parallel ranges.

    The bounds come from one ``min``/``max`` query pushed down to the database.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = (spark.read.jdbc(url, table, properties=properties)
              .agg(F.min(partition_column), F.max(partition_column)).first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions,
                           properties=properties)
