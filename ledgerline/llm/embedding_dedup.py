"""Near-duplicate vectors by NN-descent on a neighbour graph.

Each distinct vector starts with neighbours from random-hyperplane buckets; rounds of
neighbours-of-neighbours joins improve the lists.  Edges at the threshold link vectors.
A list is short, so a vector with many links may miss some.  Such saturated lists are enlarged
with neighbours from outside the vector's component until no components join; then every link
within a component is counted, and an audit against brute force tells how many were found.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.common import group_starts, whole_groups
from ledgerline.llm.components import connected_components
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

THRESHOLD = 0.98
NEIGHBOURS = 8
ROUNDS = 2
# Tables of random buckets: as many as lose at most this share of the pairs at the threshold.
TABLES, LOST = 12, 0.005
# Vectors that a bucket holds on average, and that one block comparison holds at most.
BUCKET, TILE = 16, 1024
MAX_BITS = 30
# Angular steps, for one reach of a link, by which a large component is divided.
STEPS = 8
# An audit draws vectors until so many have links, in these draws at most; the share that must be found.
AUDIT, DRAWS, RECALL, TRIES = 200, (500, 2000, 8000), 0.98, 3


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit``: directions in double precision.

    ``unit`` is null if the id, label or vector is null, or the vector is zero or has null or
    non-finite components.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vec_id, label, v in zip(*batch.columns):
                x = np.array([np.nan if c is None else c for c in v.as_py() or ()], float)
                largest = np.abs(x).max(initial=0.0)
                good = vec_id.is_valid and label.is_valid and 0 < largest < np.inf
                x = x / largest if good else x
                units.append((x / np.linalg.norm(x) + 0.0).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())],
                                             ["vec_id", "label", "unit"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>")).mapInArrow(
        scale, "vec_id long, label string, unit binary")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([np.frombuffer(u, float) for u in column.to_pylist()])


def _edges(a: np.ndarray, b: np.ndarray, sim: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sim)], ["src", "dst", "sim"])


EDGES = "src long, dst long, sim double"


def _nearest_in_groups(key: list[str], neighbours: int):
    """Compare the vectors of each group; each keeps its nearest ones of other components."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            starts = group_starts(*(table.column(k).to_numpy() for k in key))
            ends = np.append(starts[1:], table.num_rows)
            ids, component, units = table.column("id").to_numpy(), table.column("component").to_numpy(), table.column("unit")
            found = []
            for s, e in zip(starts, ends):
                own, at = np.unique(ids[s:e], return_index=True)
                part = component[s:e][at]
                if (part == part[0]).all():
                    continue
                x = _matrix(units.slice(s, e - s))[at]
                sim = x @ x.T
                sim[part[:, None] == part] = -2
                k = min(neighbours, len(own) - 1)
                near = np.argpartition(-sim, k - 1, axis=1)[:, :k]
                sim = np.take_along_axis(sim, near, 1).ravel()
                other = sim > -2
                found.append((np.repeat(own, k)[other], own[near.ravel()][other], sim[other]))
            if found:
                yield _edges(*(np.concatenate(c) for c in zip(*found)))

    return compare


def _grouped(rows: DataFrame, key: list[str], neighbours: int) -> DataFrame:
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_nearest_in_groups(key, neighbours), EDGES)


def bucket_bits(vectors: float) -> int:
    """Hyperplanes that split so many vectors into buckets of ``BUCKET``."""
    return min(MAX_BITS, max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET))))


def tables_needed(bits: int, threshold: float) -> int:
    """Tables in which all but ``LOST`` of the pairs at the threshold share a bucket at least once."""
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return max(TABLES, math.ceil(math.log(LOST) / math.log1p(-together)) if together < 1 else 0)


def first_neighbours(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Edges between vectors of one label on the same side of random hyperplanes.

    The number of planes grows with the label's vectors, so buckets stay small, and the number of
    tables with the planes, so pairs are not lost.  A bucket of near copies is split at random, and
    later rounds join its parts.
    """
    sizes = nodes.groupBy("label").count()
    bits = F.greatest(F.lit(0), F.least(F.lit(MAX_BITS), F.ceil(F.log2(F.col("count") / BUCKET)))).cast("int")
    tables = tables_needed(bucket_bits(sizes.agg(F.max("count")).first()[0] or 0), threshold)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for unit in batch.column("unit").to_pylist():
                x = np.frombuffer(unit, float)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng((seed, len(x))).normal(size=(tables * MAX_BITS, len(x)))
                side = (planes[len(x)] @ x > 0).reshape(tables, MAX_BITS)
                codes.append((side @ (1 << np.arange(MAX_BITS)) | len(x) << 32).tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.list_(pa.int64()))], [*batch.schema.names, "codes"])

    coded = (nodes.select("id", "component", "label", "unit")
             .mapInArrow(sides, "id long, component long, label string, unit binary, codes array<long>")
             .join(sizes.select("label", bits.alias("bits")), "label")
             .select("id", "component", "label", "unit", "bits", F.posexplode("codes").alias("table", "code"))
             .withColumn("code", F.expr("code & ((shiftleft(-1L, 32)) | (shiftleft(1L, bits) - 1))"))
             .withColumn("bucket", F.xxhash64("label", "table", "code")))
    full = coded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("id", "table"), F.ceil(F.col("n") / TILE))
    return _grouped(coded.join(full, "bucket").select("bucket", part.alias("part"), "id", "component", "unit"),
                    ["bucket", "part"], NEIGHBOURS)


def best(edges: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest neighbours of each vector among ``edges``."""
    order = Window.partitionBy("src").orderBy(F.desc("sim"), "dst")
    return (edges.groupBy("src", "dst").agg(F.max("sim").alias("sim"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours).drop("place"))


def descend(graph: DataFrame, nodes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One NN-descent round: compare all vectors that share a neighbour, in ``graph`` or ``known``."""
    back = best(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "sim"))
    lists = graph.union(known) if known else graph
    members = (lists.select(F.col("src").alias("hub"), F.col("dst").alias("id"))
               .union(back.select("src", "dst")).union(lists.select("src", "src")).distinct())
    found = _grouped(members.join(nodes.select("id", "component", "unit"), "id"), ["hub"], NEIGHBOURS // 2)
    return best(graph.union(found))


def search(nodes: DataFrame, threshold: float, seed: int, graph: DataFrame | None = None,
           known: DataFrame | None = None) -> DataFrame:
    """The nearest neighbours of each of ``nodes`` outside its ``component``; improves ``graph`` if given."""
    start = first_neighbours(nodes, threshold, seed)
    graph = best(graph.union(start) if graph else start).checkpoint()
    for _ in range(ROUNDS):
        graph = descend(graph, nodes, known).checkpoint()
    return graph


def join_components(graph: DataFrame, nodes: DataFrame, links: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """All ``links`` needed to connect the vectors, and the components they make.

    A link is left out of the lists only where both vectors have ``NEIGHBOURS // 2`` nearer
    ones, which link too.  So only vectors with that many links can have one to another
    component that no list holds.  Their lists get ``NEIGHBOURS`` more places, for vectors of other
    components: those of their own are all compared later.
    """
    lists, found = graph, links
    while True:
        components = connected_components(links, "src", "dst").checkpoint()
        crowded = found.groupBy("src").count().where(F.col("count") >= NEIGHBOURS // 2)
        again = (nodes.drop("component").join(crowded, nodes.id == crowded.src, "left_semi")
                 .join(components, F.col("id") == components.node).drop("node").checkpoint())
        if again.groupBy("label").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").isEmpty():
            return links, components
        seed += TRIES
        more = search(again, threshold, seed, known=lists)
        lists, found = lists.union(more), more.where(F.col("sim") >= threshold)
        if found.isEmpty():
            return links, components
        links = links.union(found)


def _with_angles(members: DataFrame) -> DataFrame:
    """``members`` with each vector's ``angle`` to the middle of its component.

    Any direction would do as the middle, so it is the mean of a few members.
    """
    few = Window.partitionBy("component").orderBy(F.xxhash64("id"), "id")
    middles = (members.select("component", "id", "unit").withColumn("place", F.row_number().over(few)).where("place <= 64")
               .groupBy("component").agg(F.collect_list("unit").alias("some")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles, means = [], {}
            for component, unit, some in zip(batch.column("component").to_pylist(), batch.column("unit").to_pylist(), batch.column("some")):
                if component not in means:
                    mean = np.mean([np.frombuffer(u, float) for u in some.as_py()], axis=0)
                    means[component] = mean / max(np.linalg.norm(mean), 1e-300)
                angles.append(math.acos(max(-1.0, min(1.0, float(means[component] @ np.frombuffer(unit, float))))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(angles, pa.float64())],
                                             ["component", "id", "n", "unit", "angle"])

    return members.select("component", "id", "n", "unit").join(middles, "component").mapInArrow(
        measure, "component long, id long, n long, unit binary, angle double")


def _divide(large: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links of large components that angles settle, and the rows whose links must be compared.

    Vectors are divided into rings by their angle to the component's middle.  Two rings whose
    angles differ by more than a link's reach hold no link; if their sum is within reach, all pairs link.
    """
    reach, margin = math.acos(threshold), 1e-6
    ringed = _with_angles(large).withColumn("ring", F.floor(F.col("angle") * (STEPS / max(reach, margin)))).checkpoint()
    rings = ringed.groupBy("component", "ring").agg(
        F.min("angle").alias("low"), F.max("angle").alias("high"), F.sum("n").alias("total"), F.ceil(F.count("*") / TILE).alias("tiles"))
    pairs = (rings.alias("a").join(rings.alias("b"), "component")
             .where(F.greatest(F.col("a.low") - F.col("b.high"), F.col("b.low") - F.col("a.high")) <= reach + margin)
             .select("component", F.col("a.ring").alias("ring"), F.col("a.tiles").alias("tiles"), F.col("b.ring").alias("ring2"),
                     F.col("b.tiles").alias("tiles2"), F.col("b.total").alias("total"),
                     (F.col("a.high") + F.col("b.high") <= reach - margin).alias("all")))
    settled = pairs.where("all").groupBy("component", "ring").agg(
        F.sum("total").alias("total"), F.max(F.col("ring") == F.col("ring2")).alias("itself"))
    links = ringed.join(settled, ["component", "ring"]).select(
        "id", (F.col("total") - F.when(F.col("itself"), F.col("n")).otherwise(0)).alias("links"))
    tile = F.shiftleft(F.col("ring"), 32) + F.pmod(F.xxhash64("id"), F.col("tiles"))
    rows = (ringed.join(pairs.where("not all"), ["component", "ring"])
            .select("component", tile.alias("own"), "id", "n", "unit", "ring2", F.explode(F.sequence(F.lit(0), F.col("tiles2") - 1)).alias("part"))
            .select("component", "own", (F.shiftleft(F.col("ring2"), 32) + F.col("part")).alias("other"), "id", "n", "unit"))
    return links, rows


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: for ``component, id, n, unit``, other vectors of the component in reach.

    A large component is compared tile against tile, each pair of tiles in a group of its
    own, where angles do not settle the matter; only counts leave a group.
    """
    sizes = members.groupBy("component").agg((F.count("*") > TILE).alias("large"))
    sized = members.join(sizes, "component")
    rows = sized.where("not large").select("component", F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("other"), "id", "n", "unit")
    settled = None
    if not sizes.where("large").isEmpty():
        settled, compared = _divide(sized.where("large"), threshold)
        rows = rows.union(compared)
    rows = rows.select("component", F.least("own", "other").alias("t1"), F.greatest("own", "other").alias("t2"), "own", "id", "n", "unit")
    key = ["component", "t1", "t2"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            t1, t2, own, ids, n = (table.column(c).to_numpy() for c in ("t1", "t2", "own", "id", "n"))
            starts = group_starts(*(table.column(k).to_numpy() for k in key))
            links = np.zeros(len(ids), "i8")
            for s, e in zip(starts, np.append(starts[1:], len(ids))):
                x = _matrix(table.column("unit").slice(s, e - s))
                near = x @ x.T >= threshold
                np.fill_diagonal(near, False)
                if t1[s] != t2[s]:
                    near &= own[s:e, None] != own[None, s:e]
                links[s:e] = near @ n[s:e]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "links"])

    counted = rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(count, "id long, links long")
    return (counted.union(settled) if settled else counted).groupBy("id").agg(F.sum("links").alias("links"))


def true_links(nodes: DataFrame, asked: DataFrame, threshold: float) -> DataFrame:
    """``id, every``: links of the few vectors ``asked``, by comparing them with all ``nodes``."""
    queries = defaultdict(list)
    for r in asked.select("id", "label", "unit").collect():
        queries[r["label"], len(r["unit"])].append((r["id"], bytes(r["unit"])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, int] = defaultdict(int)
        for batch in batches:
            ids, n, units = batch.column("id").to_numpy(), batch.column("n").to_numpy(), batch.column("unit").to_pylist()
            places = defaultdict(list)
            for i, label in enumerate(batch.column("label").to_pylist()):
                places[label, len(units[i])].append(i)
            for kind, at in places.items():
                x = np.array([np.frombuffer(units[i], float) for i in at])
                for start in range(0, len(queries.get(kind, ())), 256):
                    own, unit = zip(*queries[kind][start:start + 256])
                    near = np.array([np.frombuffer(u, float) for u in unit]) @ x.T >= threshold
                    near &= np.array(own)[:, None] != ids[at]
                    for i, links in zip(own, (near @ n[at]).tolist()):
                        total[i] += links
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["id", "every"])

    return (nodes.select("id", "label", "unit", "n").mapInArrow(compare, "id long, every long")
            .groupBy("id").agg(F.sum("every").alias("every")))


def recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float | None:
    """Mean share of a vector's links that ``links`` has too, over vectors drawn at random that have any.

    Each vector counts alike, so large groups do not hide lost pairs.  None if no vector drawn has a link.
    """
    n = drawn = 0
    found = 0.0
    for size in DRAWS:
        asked = nodes.orderBy(F.xxhash64("id"), "id").offset(drawn).limit(size)
        row = (true_links(nodes, asked, threshold).where("every > 0").join(links, "id", "left")
               .agg(F.count("*"), F.sum(F.coalesce("links", F.lit(0)) / F.col("every"))).first())
        n, found, drawn = n + row[0], found + (row[1] or 0), drawn + size
        if n >= AUDIT:
            break
    return found / n if n else None


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link if they have the same label and at least the threshold's cosine.  Null
    ids, null labels, and vectors that are null, zero or have null or non-finite components, link
    with nothing.  Equal directions count as one vector with copies.  If an audit against
    brute force finds too few links, the search goes on from other random buckets; if they
    stay too few, it fails.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    unit_vectors(vectors).write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units")
    units.where("unit is not null").groupBy("label", "unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes").withColumn("component", F.col("id"))

    graph = edges = None
    for attempt in range(TRIES):
        graph = search(nodes, threshold, attempt, graph)
        near = graph.where(F.col("sim") >= threshold)
        edges, components = join_components(graph, nodes, edges.union(near) if edges else near, threshold, attempt)
        members = components.join(nodes.drop("component"), components.node == F.col("id")).select("component", "id", "n", "unit")
        links = count_links(members, threshold).checkpoint()
        share = recall(nodes, links, threshold)
        if share is None or share >= RECALL:
            break
    else:
        raise RuntimeError(f"only {share:.1%} of the audited links were found in {TRIES} searches")

    nodes = nodes.drop("component")
    found = (nodes.join(components, nodes.id == components.node, "left").join(links, "id", "left")
             .select("label", "unit", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links")))
    return (units.join(found, ["label", "unit"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(read_table(spark, root, "embeddings"))
