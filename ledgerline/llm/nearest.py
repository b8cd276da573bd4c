"""Nearest neighbours by one-bit codes of randomly rotated vectors.

Each vector is centred, turned by a random rotation and kept as the signs of its
coordinates.  These bits and two numbers estimate its distance to a query, with an error bound that
almost always holds.  Only vectors that may be nearer than the nearest found so far
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.common import finite_vectors, group_starts
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

NEIGHBOURS = 10
EVERY = 100
# Bits of a code at least: vectors of fewer dimensions are turned within a larger space.
BITS = 256
# Standard errors of an estimate that count as possible.
BOUND = 3.0
# Vectors that the centre is the mean of.
CENTRE_ROWS = 10_000
# Queries and vectors that are compared in one task, and pairs at a time.
QUERIES, TILE, PAIRS = 1 << 13, 1 << 14, 1 << 21

INDEX = "node long, vector array<double>, code binary, norm double, fit double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Rotation:
    """A random rotation about a centre; the same for the same number of dimensions."""

    def __init__(self, centre: np.ndarray):
        bits = max(BITS, -(-len(centre) // 8) * 8)
        self.centre = centre
        self.turn = np.linalg.qr(np.random.default_rng(len(centre)).normal(size=(bits, len(centre))))[0]

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Turned unit vectors from the centre, and their distances from it."""
        away = vectors - self.centre
        norm = np.linalg.norm(away, axis=1)
        return (away / np.where(norm, norm, 1)[:, None]) @ self.turn.T, norm


def encode(nodes: DataFrame, rotation: Rotation) -> DataFrame:
    """Add ``code``, ``norm`` and ``fit`` to ``node, vector``.

    ``norm`` is the distance from the centre, ``fit`` the product of the unit vector with
    the one that its code stands for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned, norm = rotation(_matrix(batch.column("vector")))
            codes = np.packbits(turned > 0, axis=1)
            fit = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norm), pa.array(fit)],
                ["node", "vector", "code", "norm", "fit"])

    return nodes.select("node", "vector").mapInArrow(run, INDEX)


class Search:
    """The nearest vectors found so far for each of some queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: Rotation, count: int):
        self.ids, self.queries, self.count = ids, queries, count
        self.turned, self.norm = rotation(queries)
        self.near = np.full((len(ids), count), np.inf)
        self.node = np.full((len(ids), count), np.iinfo(np.int64).max)

    def add(self, node: np.ndarray, vectors: np.ndarray, codes: np.ndarray, norm: np.ndarray, fit: np.ndarray) -> None:
        bits = self.turned.shape[1]
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        fit = np.where(fit > 0, fit, 1)
        cosine = (self.turned.astype(np.float32) @ signs.T) / (np.sqrt(bits) * fit)
        error = BOUND * np.sqrt(np.maximum(1 - fit ** 2, 0) / (bits - 1)) / fit
        squares, product = self.norm[:, None] ** 2 + norm ** 2, 2 * self.norm[:, None] * norm
        # The vectors that seem nearest come first, so that the others have a distance to beat.
        some = min(self.count, len(node))
        guess = np.argpartition(squares - product * cosine, some - 1, axis=1)[:, :some]
        self._compare(np.repeat(np.arange(len(self.ids)), some), guess.ravel(), node, vectors)
        possible = squares - product * np.minimum(cosine + error, 1) <= self.near[:, -1:] ** 2 * (1 + 1e-9) + 1e-12
        np.put_along_axis(possible, guess, False, 1)
        query, at = np.nonzero(possible)
        step = max(1, PAIRS // vectors.shape[1])
        for i in range(0, len(query), step):
            self._compare(query[i:i + step], at[i:i + step], node, vectors)

    def _compare(self, query: np.ndarray, at: np.ndarray, node: np.ndarray, vectors: np.ndarray) -> None:
        """Measure pairs exactly and keep the nearest of each query, of equal ones the smallest."""
        near = np.sqrt(((vectors[at] - self.queries[query]) ** 2).sum(1))
        better = near <= self.near[query, -1]
        query, at, near = query[better], at[better], near[better]
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.count)])
        near = np.concatenate([near, self.near[touched].ravel()])
        node = np.concatenate([node[at], self.node[touched].ravel()])
        order = np.lexsort((node, near, query))
        starts = group_starts(query[order])
        if len(starts):
            best = order[starts[:, None] + np.arange(self.count)]
            self.near[touched], self.node[touched] = near[best], node[best]

    def result(self) -> pa.RecordBatch:
        found = np.isfinite(self.near)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, found.sum(1))), pa.array(self.node[found]), pa.array(self.near[found])],
            ["query_id", "node", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest rows of ``vectors`` to each query.

    Both tables have ``vec_id, embedding``.  The score is the Euclidean distance; of equally near rows
    the smaller id comes first.  Rows with a query's own id are no neighbours of it.  Vectors that
    are null, empty or zero, hold null or non-finite entries, or have another length than
    most take no part, nor do rows without an id.  If a query's id repeats, its least vector counts.

    The codes of all vectors are compared with all queries, in blocks of both.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "nearest")
    zero = F.forall("vector", lambda c: c == 0)
    usable = finite_vectors(vectors).where(~zero & F.col("vec_id").isNotNull())
    # Equal vectors are one node.  Only the first ids of a node can be among the nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    (usable.withColumn("place", place).where(F.col("place") <= count + 1)
     .groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")).write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")
    sample = nodes.select("vector").limit(CENTRE_ROWS).toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rotation = Rotation(np.mean(np.stack(sample), axis=0))
    asked = (finite_vectors(queries).where(~zero & F.col("vec_id").isNotNull() & (F.size("vector") == len(rotation.centre)))
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    tiles, blocks = nodes.count() // TILE + 1, asked.count() // QUERIES + 1

    # A task for each pair of a query block and a vector tile.
    own_block, own_tile = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("node"), F.lit(tiles))
    left = asked.select(F.lit(0).alias("kind"), F.col("vec_id").alias("node"), "vector", own_block.alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"))
    right = encode(nodes, rotation).select("*", F.lit(1).alias("kind"), own_tile.alias("tile"),
                                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    key = ["block", "tile"]
    pairs = left.unionByName(right, allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asking, state = None, [], None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in (*key, "kind")]
            starts = group_starts(*columns)
            for s, e in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(s, e - s)
                task = tuple(c[s] for c in columns[:2])
                if task != current:
                    if state:
                        yield state.result()
                    current, asking, state = task, [], None
                ids, x = part.column("node").to_numpy(), _matrix(part.column("vector"))
                if columns[2][s] == 0:
                    asking.append((ids, x))
                    continue
                if not asking:
                    continue
                state = state or Search(*map(np.concatenate, zip(*asking)), rotation, count + 1)
                codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
                norm, fit = part.column("norm").to_numpy(), part.column("fit").to_numpy()
                step = max(count + 1, PAIRS // len(state.ids))
                for i in range(0, len(ids), step):
                    rows = slice(i, i + step)
                    state.add(ids[rows], x[rows], codes[rows], norm[rows], fit[rows])
        if state:
            yield state.result()

    found = (pairs.repartition(*key).sortWithinPartitions(*key, "kind")
             .mapInArrow(search, "query_id long, node long, score double"))
    first = Window.partitionBy("query_id")
    return (found.withColumn("place", F.row_number().over(first.orderBy("score", "node"))).where(F.col("place") <= count + 1)
            .join(nodes.select("node", "ids"), "node")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(first.orderBy("score", "vec_id"))).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest other embeddings of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
