"""How text filters overlap, and what each would remove in every order they can run in.

Five filters, named by letters: A finds texts of few words, B those that repeat their words,
C those with many capitals, D those with symbols of markup or code, and E copies of a text
with a smaller id.

Copies are found in compressed tries whose ends hold the least id of a text.  Each batch
of documents is settled in a trie of its own first, so that a frequent text goes on once per
batch.  The rest is partitioned by ranges of text prefixes, longer ones where many
texts begin alike, and each prefix gets its trie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import whole_groups
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = re.compile(rb"[ \t-\r]")
# Bytes of one text that are split into words at a time.
STEP = 1 << 20
# Bytes of text for one task, and the first length of a prefix.
TASK_BYTES, PREFIX = 1 << 26, 16

ROWS = "doc_id long, part string, fails string, open boolean, text binary"


def failed_filters(text: bytes, characters: int) -> str:
    """The letters of the filters A to D that a UTF-8 text fails."""
    words, distinct, at = 0, set(), 0
    while at < len(text):
        space = SPACE.search(text, at + STEP)
        stop = space.start() if space else len(text)
        found = text[at:stop].split()
        words += len(found)
        distinct.update(found)
        at = stop
    fails = {"A": words < MIN_WORDS,
             "B": 100 * len(distinct) < MIN_DISTINCT_PERCENT * words,
             "C": 100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * characters,
             "D": len(text.translate(None, SYMBOLS)) < len(text)}
    return "".join(name for name, failed in fails.items() if failed)


class TextTrie:
    """A trie whose edges hold runs of bytes; the end of a text holds its least id and row."""

    def __init__(self):
        self.edges: list[dict[int, tuple[bytes, int]]] = [{}]
        self.least: dict[int, tuple[int, int]] = {}

    def _node(self) -> int:
        self.edges.append({})
        return len(self.edges) - 1

    def insert(self, text: bytes, doc_id: int, row: int) -> int:
        """Add a text and return the node where it ends."""
        node, at = 0, 0
        while at < len(text):
            edge = self.edges[node].get(text[at])
            if edge is None:
                end = self._node()
                self.edges[node][text[at]] = (text[at:], end)
                node, at = end, len(text)
                continue
            label, child = edge
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same, differs = 1, min(len(label), len(text) - at + 1)
            while differs - same > 1:
                middle = (same + differs) // 2
                if text.startswith(label[:middle], at):
                    same = middle
                else:
                    differs = middle
            fork = self._node()
            self.edges[fork][label[same]] = (label[same:], child)
            self.edges[node][text[at]] = (label[:same], fork)
            node, at = fork, at + same
        self.least[node] = min(self.least.get(node, (doc_id, row)), (doc_id, row))
        return node


def first_copies(texts: list[bytes], ids: list[int | None]) -> list[int]:
    """For each text the row of its copy with the least id; rows without an id come last."""
    trie = TextTrie()
    ends = [trie.insert(text, (1 << 63) if doc_id is None else doc_id, row)
            for row, (text, doc_id) in enumerate(zip(texts, ids))]
    return [trie.least[end][1] for end in ends]


def _rows(table: pa.Table | pa.RecordBatch, fails: list[str], texts: list[bytes | None]) -> pa.RecordBatch:
    columns = [table.column(c) for c in ("doc_id", "part")]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(fails, pa.string()), pa.array([t is not None for t in texts], pa.bool_()), pa.array(texts, pa.binary())],
        ["doc_id", "part", "fails", "open", "text"])


def _check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the filters A to D, and settle the copies within each batch."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        characters = pc.utf8_length(batch.column("text")).to_pylist()
        first = first_copies(texts, batch.column("doc_id").to_pylist())
        found = {row: failed_filters(texts[row], characters[row] or 0) for row in set(first)}
        yield _rows(batch, [found[f] + ("E" if f != row else "") for row, f in enumerate(first)],
                    [texts[row] if f == row else None for row, f in enumerate(first)])


def _settle_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the copies within each ``key``; texts whose copies have other keys stay open."""
    for table in whole_groups(batches, ["key"]):
        texts = table.column("text").to_pylist()
        first = first_copies(texts, table.column("doc_id").to_pylist())
        fails, again = table.column("fails").to_pylist(), table.column("again").to_pylist()
        yield _rows(table, [fails[row] + ("E" if f != row else "") for row, f in enumerate(first)],
                    [texts[row] if f == row and again[row] else None for row, f in enumerate(first)])


def _by_prefix(texts: DataFrame, limit: int, path: str) -> DataFrame:
    """``texts`` with a ``key`` by which copies meet and no more than ``limit`` bytes do.

    The key hashes a prefix of the text: a longer one as long as too many texts share it.  The
    copies of a single text that are too many are spread over several keys; ``again``
    says so.
    """
    keyed, width = texts.withColumn("key", F.xxhash64(F.substring("text", 1, PREFIX))), PREFIX
    content = F.xxhash64("text")
    while True:
        # No more keys than the texts have times the limit in bytes.
        (keyed.groupBy("key").agg(F.sum(F.length("text")).alias("bytes"), F.count("*").alias("n"),
                                  (F.min(content) < F.max(content)).alias("differ"))
         .where((F.col("bytes") > limit) & (F.col("n") > 3)).write.parquet(f"{path}-{width}"))
        crowded = texts.sparkSession.read.parquet(f"{path}-{width}")
        if crowded.where("differ").isEmpty():
            break
        width *= 8
        longer = F.xxhash64(F.substring("text", 1, width))
        keyed = (keyed.join(crowded.where("differ").select("key", "differ"), "key", "left")
                 .withColumn("key", F.when(F.col("differ"), longer).otherwise(F.col("key"))).drop("differ"))
    spread = F.pmod(F.xxhash64("doc_id"), F.floor(F.sqrt("n")))
    return (keyed.join(crowded.select("key", "n"), "key", "left")
            .withColumn("again", F.col("n").isNotNull())
            .withColumn("key", F.when(F.col("again"), F.xxhash64("key", spread)).otherwise(F.col("key"))).drop("n"))


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails`` for every row of ``doc_id, part, text``: the filters it fails.

    A null text counts as empty, a null part as the empty string.  Rows that share both id and
    text count as copies, so one of them is the first; rows without an id come last.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "filter-audit")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"), "text")
     .mapInArrow(_check_texts, ROWS).write.parquet(f"{path}/0"))
    rounds = [spark.read.parquet(f"{path}/0")]
    while True:
        rest = rounds[-1].where("open").drop("open")
        size = rest.agg(F.sum(F.length("text"))).first()[0]
        if size is None:
            return reduce(DataFrame.union, [r.where("not open").select("doc_id", "part", "fails") for r in rounds])
        tasks = max(size // TASK_BYTES + 1, spark.sparkContext.defaultParallelism)
        (_by_prefix(rest, size // tasks // 4, f"{path}/crowded-{len(rounds)}")
         .repartitionByRange(tasks, F.substring("text", 1, PREFIX), "key").sortWithinPartitions("key")
         .mapInArrow(_settle_copies, ROWS).write.parquet(f"{path}/{len(rounds)}"))
        rounds.append(spark.read.parquet(f"{path}/{len(rounds)}"))


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, by ``part``.

    ``failed`` has ``doc_id, part, fails``, and ``labels`` has ``doc_id, quality, toxic``.
    ``kept`` rows are left after the step; ``removed`` ones go at it, ``good_lost`` of them good and
    ``toxic_lost`` toxic; ``redundant`` ones fail its filter but went before; ``unique_fails``
    fail no other filter.  ``shapley`` is the filter's ``removed``, summed over all orders.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (failed.join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    orders = ["".join(o) for o in permutations(FILTERS)]
    steps = (counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("name", F.expr("substring(filter_order, step, 1)")))
    before = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    fails = F.expr("instr(fails, name) > 0")

    def total(rows, of: str = "n"):
        return F.sum(F.when(rows, F.col(of)).otherwise(0))

    # Among the filters that a text fails, each is the first in an equal share of the orders.
    share = F.floor(F.col("n") * len(orders) / F.length("fails"))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~before & ~fails).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("fails") == F.col("name")).alias("unique_fails"),
        total(fails & ~before, "good").alias("good_lost"), total(fails & ~before, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all orders of the filters, over every document by language."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("lang").alias("part"), "text")
    return audit_orders(failures(docs), read_table(spark, root, "labels"))
