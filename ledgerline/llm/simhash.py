"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerline.llm.common import group_starts, whole_groups
from ledgerline.llm.components import connected_components
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Fingerprints that one block comparison holds; larger groups are cut into tiles.
TILE = 2048


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text: the majority of its shingles' hash bits.

    Words are separated by ASCII white space, and A-Z counts as a-z.  A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    w = (text or "").encode("utf-8").lower().split()
    if not w:
        return 0
    join, h = b" ".join, xxh64_digest
    shingles = map(join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [join(w)]
    hashes = np.frombuffer(b"".join([h(s, HASH_SEED) for s in shingles]), np.uint8)
    n = len(hashes) // 8
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[8 * i:8 * (i + (1 << 16))]).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (signed long) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = pa.array([simhash(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fp], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, fp long")


def bit_planes(fps: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row b holds bit b of every fingerprint."""
    bits = np.unpackbits(fps.astype(">u8").view(np.uint8)).reshape(-1, 64)
    bits = np.pad(bits, ((0, -len(fps) % 64), (0, 0)))
    return np.packbits(bits.T.copy(), axis=1).view(np.uint64)


def within(queries: np.ndarray, planes: np.ndarray, n: int, radius: int) -> np.ndarray:
    """Which of ``n`` fingerprints in bit planes differ from each query by at most ``radius`` bits.

    64 distances are counted per machine word: each plane's differing bits are added to
    vertical counters by carry-save addition.  A query is given up as soon as all its
    distances exceed the radius.
    """
    width = (radius + 1).bit_length()
    flips = np.unpackbits(queries.astype(">u8").view(np.uint8)).reshape(-1, 64).astype(np.uint64)
    flips = np.uint64(0) - flips
    active = np.arange(len(queries))
    near = np.zeros((len(queries), planes.shape[1]), np.uint64)
    count = np.zeros((width, len(queries), planes.shape[1]), np.uint64)
    over = np.zeros((len(queries), planes.shape[1]), np.uint64)
    for b in range(64):
        carry = planes[b] ^ flips[active, b][:, None]
        for digit in count:
            digit ^= carry
            carry = carry & ~digit
        above = np.zeros_like(over)
        equal = ~above
        for i in reversed(range(width)):
            if radius >> i & 1:
                equal &= count[i]
            else:
                above |= equal & count[i]
                equal &= ~count[i]
        over |= carry | above
        if b % 8 == 7:
            left = ~(over == ~np.uint64(0)).all(axis=1)
            if not left.all():
                active, count, over = active[left], count[:, left], over[left]
            if not len(active):
                break
    near[active] = ~over
    return np.unpackbits(near.view(np.uint8), axis=1)[:, :n].astype(bool)


def _forest(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group that are within the radius, at most one each."""
    n = len(fps)
    planes = bit_planes(fps)
    todo = np.ones(n, bool)
    a, b = [], []
    while todo.any():
        front = np.flatnonzero(todo)[:1]
        todo[front] = False
        while len(front):
            near = within(fps[front], planes, n, radius) & todo
            found = np.flatnonzero(near.any(axis=0))
            a.append(fps[front[near[:, found].argmax(axis=0)]])
            b.append(fps[found])
            todo[found] = False
            front = found
    return np.concatenate(a), np.concatenate(b)


def near_links(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``fp`` within the distance.

    The 64 bits are cut into ``max_distance + 2`` blocks.  Two fingerprints within the
    distance agree on at least two blocks, so they meet in the bucket of such a pair;
    buckets hold few unrelated fingerprints.  A bucket above ``TILE`` fingerprints is
    compared tile against tile in separate tasks.
    """
    blocks = max_distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    rows = fps.select("fp", F.explode(keys).alias("k")).select("fp", "k.band", "k.bits")
    sizes = rows.groupBy("band", "bits").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("fp"), tiles)
    tiled = (rows.join(sizes, ["band", "bits"])
             .select("band", "bits", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .select("band", "bits", F.least("own", "other").alias("t1"), F.greatest("own", "other").alias("t2"), "fp"))
    key = ["band", "bits", "t1", "t2"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            columns = [table.column(k).to_numpy() for k in key]
            fp = table.column("fp").to_numpy()
            starts = group_starts(*columns)
            ends = np.append(starts[1:], len(fp))
            pairs = ends - starts == 2
            x, y = fp[starts[pairs]], fp[starts[pairs] + 1]
            close = np.bitwise_count((x ^ y).view(np.uint64)) <= max_distance
            found = [(x[close], y[close])]
            found += [_forest(fp[s:e].view(np.uint64), max_distance)
                      for s, e in zip(starts[~pairs], ends[~pairs]) if e - s > 2]
            a, b = (np.concatenate([f[i].view(np.int64) for f in found]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (tiled.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents are linked when their fingerprints differ by at most ``max_distance``
    bits; a component is named by its least document id.  Null and empty texts have
    fingerprint zero and are linked like any other.  Equal fingerprints are compared
    once, whatever the number of their documents.  Rows without an id take the component
    of documents with an equal fingerprint, or null.
    """
    path = scratch_path(docs.sparkSession, "simhash")
    fingerprints(docs, words).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = near_links(first.select("fp"), max_distance).distinct()
    ids = (links.join(first.select(F.col("fp").alias("a"), F.col("first_id").alias("a_id")), "a")
           .join(first.select(F.col("fp").alias("b"), F.col("first_id").alias("b_id")), "b"))
    components = connected_components(ids, "a_id", "b_id")
    named = (first.join(components, first.first_id == components.node, "left")
             .select("fp", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(named, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group.

    Rows without an id can't be told apart and all stay; so do rows that share the id of
    a group's first document.
    """
    first = near_duplicates(docs).where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
