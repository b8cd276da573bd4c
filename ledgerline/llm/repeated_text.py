"""Remove passages of text that already occurred earlier in the corpus.

A byte goes if some string of ``LENGTH`` bytes covers it that also starts earlier: in a
document of smaller id, or earlier in the same one.

Strings that repeat are found without comparing everything with everything.  The rolling
hashes of a string's short grams have a least value, which equal strings share.  So each
text is cut into blocks of neighbouring strings with the same least value, and only
blocks whose value occurs elsewhere go on.  Equal blocks are settled by their hashes; of
different blocks with the same value, the suffixes of the first copies are ranked, and the nearest
smaller positions in suffix order give each string's longest earlier match.  If a common
phrase gives too many blocks the same value, they are cut anew by the hashes of longer grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import group_starts, in_slices, whole_groups
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

LENGTH = 100
# Lengths of the hashed grams: the next one serves where blocks with one least gram are too many.
# The last is the whole string, so that only runs of one string can share a hash.
GRAMS = (20, 60, LENGTH)
# Bytes of different blocks with the same least gram that are compared in one task.
GROUP_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15
# Bytes of one text that are hashed at a time, so that very long texts need little memory.
STEP = 1 << 20

BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(MULTIPLIER, n, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _join(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Hashes of strings made of one hashed in ``a`` and one of ``width`` bytes in ``b``."""
    return a * _power(width) + b


def _hashes(h: dict[int, np.ndarray], width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, from those of the powers of two in ``h``."""
    n, at, out = len(h[1]) - width + 1, 0, None
    for w in sorted(h, reverse=True):
        if width & w:
            part = h[w][at:at + n]
            out = part if out is None else _join(out, part, w)
            at += w
    return out


def blocks(text: bytes, gram: int = GRAMS[0]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a text: least gram hash, content hash, start, number of strings, repeats.

    A long text is cut every ``STEP`` strings, and a long block every ``LENGTH + 1``, which
    only makes more blocks.  The last array flags blocks near which a gram recurs at once,
    so that the block may repeat a string within itself.
    """
    out = []
    grams_each = LENGTH - gram + 1
    everything = np.frombuffer(text, np.uint8)
    for at in range(0, len(text) - LENGTH + 1, STEP):
        x = everything[at:at + STEP + LENGTH - 1]
        n = len(x) - LENGTH + 1
        h = {1: BYTE_VALUES[x]}
        for w in (1, 2, 4, 8, 16, 32):
            h[2 * w] = _join(h[w][:-w], h[w][w:], w)
        grams, strings = _mix(_hashes(h, gram)), _hashes(h, LENGTH)
        rows = np.pad(grams, (0, -len(grams) % grams_each), constant_values=0).reshape(-1, grams_each)
        recurs = np.flatnonzero((rows[:, 1:] == rows[:, :1]).any(axis=1)) * grams_each
        least, width = grams, 1
        while 2 * width <= grams_each:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[grams_each - width:grams_each - width + n])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        last = np.append(first[1:], n) - 1
        loops = last - first >= grams_each
        # Two strings at most LENGTH apart cover all between them, so their hashes tell the content.
        parts = (last - first) // (LENGTH + 1) + 1
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, last, loops = (np.repeat(a, parts) for a in (first, last, loops))
        first = first + part * (LENGTH + 1)
        last = np.minimum(last, first + LENGTH)
        count = last - first + 1
        content = _mix(strings[first] * np.uint64(3) + _mix(strings[last] + count.astype(np.uint64))) >> np.uint64(8)
        if len(recurs):
            near = np.searchsorted(recurs, first - 2 * LENGTH)
            loops |= (near < len(recurs)) & (recurs[np.minimum(near, len(recurs) - 1)] <= last + 2 * LENGTH)
        out.append((least[first].view("i8"), content.view("i8"), first + at, count, loops))
    return out


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def _previous_smaller(x: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it, or -1."""
    place = np.arange(-1, len(x) - 1)
    x = np.append(x, -1)
    larger = np.flatnonzero(x[place] > x[:-1])
    while len(larger):
        place[larger] = place[place[larger]]
        larger = larger[x[place[larger]] > x[larger]]
    return place


def longest_previous_factors(texts: list[bytes]) -> np.ndarray:
    """For each string of each text: how many of its bytes also start earlier, in steps of 4 up to 124.

    ``texts`` are in order of their place in the corpus.  All suffixes are ranked by
    their first bytes, twice as many in each round.  In suffix order, the earlier suffix that shares
    most with a given one is the nearest before or after it whose position is smaller.
    """
    half = np.uint64(32)
    data = np.frombuffer(b"".join(texts) + b"\0" * 256, np.uint8)
    word = np.zeros(len(data) - 8, np.uint64)
    for i in range(8):
        word = word << np.uint64(8) | data[i:i + len(word)]
    ranks = {4: word >> half, 8: _ranks(word)}
    for width in (8, 16, 32):
        rank = ranks[width]
        ranks[2 * width] = _ranks(rank[:-width] << half | rank[width:])
    sizes = np.array([len(t) for t in texts])
    counts = sizes - LENGTH + 1
    position = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    order = np.argsort(ranks[64][position] << half | ranks[64][position + 64], kind="stable")
    before = _previous_smaller(order)
    after = len(order) - 1 - _previous_smaller(order[::-1])[::-1]
    longest = np.zeros(len(order), np.int64)
    for near in (before, after):
        has = np.flatnonzero((near >= 0) & (near < len(order)))
        own, other = position[order[has]], position[order[near[has]]]
        shared = np.zeros(len(has), np.int64)
        for width in (64, 32, 16, 8, 4):
            shared += width * (ranks[width][own + shared] == ranks[width][other + shared])
        longest[order[has]] = np.maximum(longest[order[has]], shared)
    return longest


def _find_blocks(gram: int):
    """Blocks of the texts, or of the wanted parts of them if there is a third column."""
    names = ["least", "content", "start", "strings", "loops", "doc_id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            parts = batch.column(2) if batch.num_columns > 2 else [None] * batch.num_rows
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), parts):
                data = (text.as_py() or "").encode("utf-8")
                pieces = [(0, data)] if wanted is None else [
                    (w["start"], data[w["start"]:w["start"] + w["strings"] + LENGTH - 1]) for w in wanted.as_py()]
                for at, piece in pieces:
                    for least, content, start, strings, loops in blocks(piece, gram):
                        found.append((least, content, start + at, strings, loops, np.full(len(least), doc_id, "i8")))
                        size += len(least)
                if size > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return find


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted block, from the texts they are in."""
    for batch in batches:
        least, doc, start, piece = [], [], [], []
        for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = text.as_py().encode("utf-8")
            for w in wanted:
                least.append(w["least"])
                doc.append(doc_id)
                start.append(w["start"])
                piece.append(data[w["start"]:w["start"] + w["strings"] + LENGTH - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(least, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(piece, pa.binary())],
            ["least", "doc_id", "start", "piece"])


def _small_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of ``least``, about ``GROUP_BYTES`` of text at a time."""
    for table in whole_groups(batches, ["least"]):
        starts = group_starts(table.column("least").to_numpy())
        sizes = np.cumsum(pc.binary_length(table.column("piece")).to_numpy())
        filled = (sizes[starts] - sizes[0]) // GROUP_BYTES
        cuts = starts[np.append(True, filled[1:] != filled[:-1])]
        for s, e in zip(cuts, [*cuts[1:], table.num_rows]):
            yield table.slice(s, e - s)


def _match_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _small_tables(batches):
        doc, start = (table.column(c).to_numpy() for c in ("doc_id", "start"))
        texts = table.column("piece").to_pylist()
        counts = np.array([len(t) - LENGTH + 1 for t in texts])
        matched = longest_previous_factors(texts) >= LENGTH
        row = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hits = np.flatnonzero(matched)
        if len(hits):
            new = np.append(True, (np.diff(hits) != 1) | (np.diff(row[hits]) != 0))
            first, last = hits[new], hits[np.append(np.flatnonzero(new)[1:], len(hits)) - 1]
            begin = start[row[first]] + offset[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row[first]]), pa.array(begin), pa.array(begin + last - first + LENGTH)],
                ["doc_id", "start", "stop"])


def _wanted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text, wanted``: the texts that hold blocks of ``found``, with these blocks."""
    wanted = found.groupBy("doc_id").agg(F.collect_list(F.struct("least", "start", "strings")).alias("wanted"))
    return docs.select("doc_id", "text").join(wanted, "doc_id")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: byte ranges that repeat earlier text; they may overlap.

    ``docs`` has ``doc_id, text`` with distinct ids.  The blocks that occur more than
    once are written to the shared folder, as later steps read them.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "repeated-blocks")
    place = F.struct("doc_id", "start", "strings")
    texts, spans = docs.select("doc_id", "text"), []
    for gram in GRAMS:
        found = texts.mapInArrow(
            _find_blocks(gram), "least long, content long, start long, strings long, loops boolean, doc_id long")
        repeated = (found.groupBy("least").agg(F.count("*").alias("n"), F.max("loops").alias("any_loop"))
                    .where("n > 1 or any_loop").select("least", "any_loop"))
        found.drop("loops").join(repeated, "least").write.parquet(f"{path}/{gram}")
        again = spark.read.parquet(f"{path}/{gram}")

        first = again.groupBy("least", "content").agg(F.min(place).alias("first"), F.max("any_loop").alias("any_loop"))
        spans.append(again.join(first.select("least", "content", "first"), ["least", "content"])
                     .where(place != F.col("first"))
                     .select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop")))
        kinds = (first.groupBy("least")
                 .agg(F.count("*").alias("kinds"), F.sum(F.col("first.strings") + LENGTH - 1).alias("bytes"))
                 .where("kinds > 1").select("least", (F.col("bytes") > GROUP_BYTES).alias("large")))
        (first.join(kinds, "least", "left").where("large is not null or any_loop")
         .select("least", "first.*", F.coalesce("large", F.lit(False)).alias("large"))
         .write.parquet(f"{path}/{gram}-unsettled"))
        unsettled = spark.read.parquet(f"{path}/{gram}-unsettled")
        large = unsettled.where("large") if gram < LENGTH else unsettled.limit(0)
        small = unsettled.where("not large") if gram < LENGTH else unsettled
        spans.append(_wanted(docs, small).mapInArrow(_cut_contexts, "least long, doc_id long, start long, piece binary")
                     .repartition("least").sortWithinPartitions("least", "doc_id", "start")
                     .mapInArrow(_match_contexts, "doc_id long, start long, stop long"))
        if large.isEmpty():
            break
        texts = _wanted(docs, large)
    return reduce(DataFrame.union, spans)


def keep_first(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside the spans, and how many stretches the spans cover."""
    kept, at, stretches, end = [], 0, 0, -1
    for start, stop in sorted(spans):
        if start > end:
            stretches += 1
            kept.append(text[at:start])
        end = max(end, stop)
        at = end
    kept.append(text[at:])
    return b"".join(kept), stretches


def _numbered(docs: DataFrame) -> DataFrame:
    """``place, row, text``: a number of its own for each row, in order of ``doc_id``.

    ``row`` holds the other columns.  Ids that are unique serve as numbers.  If ids are
    null or repeat, the rows are sorted by id and text, null ids last, and written to the
    shared folder with new numbers.
    """
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("place"), F.struct(*docs.drop("text").columns).alias("row"), "text")
    if docs.groupBy(doc_id.alias("id")).count().where("id is null or count > 1").isEmpty():
        return rows
    order = [F.asc_nulls_last("place"), F.xxhash64("text")]
    path = scratch_path(docs.sparkSession, "numbered-texts")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _cut_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``row, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` is binary, or with ``as_text`` a string without the bytes of parted characters.
    """
    texts = _numbered(docs)
    spans = (repeated_spans(texts.select(F.col("place").alias("doc_id"), "text")).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8")
                kept, stretches = keep_first(data, [(s["start"], s["stop"]) for s in found.as_py() or ()])
                rows.append((len(data), len(data) - len(kept), stretches, kept.decode("utf-8", "ignore") if as_text else kept))
            n, removed, stretches, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(stretches, pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary())], schema.names)

    schema = (T.StructType([T.StructField("row", docs.drop("text").schema)])
              .add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
              .add("kept", "string" if as_text else "binary"))
    return (texts.join(spans, texts.place == spans.doc_id, "left").select("row", "text", "spans")
            .mapInArrow(cut, schema))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (binary) for every row of ``docs``.

    A null text counts as empty.  Texts shorter than the repeated length stay whole.
    Rows that share a ``doc_id`` count as documents of their own, so the first copy of a
    repeated row stays; rows without an id come after all others.
    """
    return (_cut_repeats(docs.select("doc_id", "text"))
            .select(F.col("row.doc_id").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted anew.

    Where a cut parts a character, its other bytes go too.  A null text becomes empty.
    """
    cut = _cut_repeats(docs, as_text=True).select("row", F.col("kept").alias("text"))
    anew = {"text": F.col("text"), "n_chars": F.length("text")}
    return cut.select(*[anew.get(c, F.col("row")[c]).cast(t).alias(c) for c, t in docs.dtypes])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    return (remove_repeats(read_table(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
