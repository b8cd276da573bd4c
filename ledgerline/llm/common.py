"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows with whole texts that a Python worker handles at a time.
SLICE_ROWS = 500


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for a document id; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def class_sample(df: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each class of ``label``: all rows of a smaller class.

    A row is kept by a hash of its ``key``, so the choice is the same on every run.
    Rows without a label are left out.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 20)) / (1 << 20)
    kept = F.lit(False)
    for row in counts:
        kept |= (F.col(label) == row[label]) & (share < rows / row["count"])
    return df.where(kept)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


class Memo(dict):
    """Remembers ``make(key)`` for up to ``limit`` keys, then starts afresh."""

    def __init__(self, make: Callable, limit: int = 100_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is split between tables.

    Holds one batch and the rows of the group it ends with.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        same_as_last = np.logical_and.reduce([v == v[-1] for v in values])
        breaks = np.flatnonzero(~same_as_last)
        start = int(breaks[-1]) + 1 if len(breaks) else 0
        if held:
            last = held[-1]
            continues = all(last.column(k)[-1].as_py() == v[0] for k, v in zip(key, values))
            if start == 0 and continues:
                held.append(batch)
                continue
        ready = [*held, batch.slice(0, start)]
        if any(b.num_rows for b in ready):
            yield pa.Table.from_batches(ready)
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def keep_rows(docs: DataFrame, columns: list[str], keep: Callable[[pa.RecordBatch], np.ndarray],
              done: Callable[[], None] = lambda: None) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` is true, with all their columns.

    ``keep`` gets small batches of ``columns`` as strings.  Rows pass through as they are, so filtering
    by a model needs no join.  ``done`` is called at the end of each task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            row = batch.column(0)
            seen = pa.RecordBatch.from_arrays([row.field(c).cast(pa.string()) for c in columns], columns)
            yield pa.RecordBatch.from_arrays([row.filter(pa.array(keep(seen), pa.bool_()))], ["row"])
        done()

    schema = T.StructType([T.StructField("row", docs.schema)])
    return docs.select(F.struct("*").alias("row")).mapInArrow(run, schema).select("row.*")


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows of ``vec_id, embedding`` that can be compared.

    Left out are vectors that are null or empty, or hold null or non-finite entries, and
    those of another length than most.
    """
    found = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
             .where((F.size("vector") > 0) & F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (usual["n"] if usual else 0))


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Positions where a new group begins in arrays sorted by ``keys``."""
    n = len(keys[0])
    if not n:
        return np.zeros(0, dtype=np.int64)
    change = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(change) + 1])
