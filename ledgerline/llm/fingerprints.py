"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each of the fingerprint's
samples picks one word with its rounded weight, so that two texts agree on a sample with
the probability of their generalised Jaccard similarity: the sum of the lesser weights
over the sum of the greater ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources.tables import read_table

SAMPLES = 64
# Documents that are handled together, in id order.
BLOCK_DOCS = 1000
# Neighbouring documents whose texts, two of each, share the samples of their common terms.
SET_DOCS = 31


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """``width`` of the 64 bits as a number between 0 and 1, exclusive."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) * F.lit(0.5 ** width)


def _sample(term: Column, log_weight: Column, k: int) -> Column:
    """Sample k's candidate from one term: the least over a text's terms is its sample.

    With r and c gamma variates of shape two and b uniform, all fixed by the term and k,
    the weight is rounded down to exp(r (t - b)) for a whole t, and the term competes by
    ln c - r (t - b + 1).  That value fills the high bits; the low 32 identify term and t.
    """
    bits = F.xxhash64(term, F.lit(k))
    r = -F.ln(_uniform(bits, 0, 13) * _uniform(bits, 13, 13))
    ln_c = F.ln(-F.ln(_uniform(bits, 26, 13) * _uniform(bits, 39, 13)))
    b = _uniform(bits, 52, 12)
    t = F.floor(log_weight / r + b)
    rank = ((ln_c - r * (t - b + 1) + 256) * (1 << 21)).cast("long")
    identity = bits.bitwiseXOR(t * 40503).bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(rank, 32).bitwiseOR(identity)


def shared_terms(texts: DataFrame) -> DataFrame:
    """``block, set, term, w, holders``: each term of a set once for every count it has there.

    ``texts`` has ``block, set, no, text``; ``no`` is below 63 and unique in a set.  ``w`` is the count's
    logarithm, and bit ``no`` of ``holders`` tells whether that text holds the term so often.  If ``texts``
    is partitioned by block, nothing is shuffled.  A text without words has a null term.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    return (texts.select("block", "set", "no", F.explode(words).alias("word"))
            .select("block", "set", "no", F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
            .groupBy("block", "set", "no", "term").agg(F.count("term").alias("n"))
            .groupBy("block", "set", "term", "n").agg(F.bit_or(F.expr("shiftleft(1L, no)")).alias("holders"))
            .select("block", "set", "term", F.log(F.col("n").cast("double")).alias("w"), "holders"))


def sample_terms(texts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``block, set, no`` and ``samples`` (array of long) for each row of ``texts``, as for ``shared_terms``.

    A candidate is costly, so it is computed once for all texts of a set that hold its term equally
    often: first the least of each group of terms with the same holders, then the least of each text.
    A text without words has null samples.
    """
    # Without a term the count is zero, so weight and samples are null.  A condition around
    # a sample would have Spark compute its shared parts again at each place of use.
    names = [f"s{k}" for k in range(samples)]
    least = shared_terms(texts).groupBy("block", "set", "holders").agg(
        *[F.min(_sample(F.col("term"), F.col("w"), k)).alias(s) for k, s in enumerate(names)])
    held = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda no: F.getbit("holders", no) == 1)
    low = F.lit((1 << 32) - 1)
    return (least.select("block", "set", F.explode(held).alias("no"), *names)
            .groupBy("block", "set", "no").agg(*[F.min(s).alias(s) for s in names])
            .select("block", "set", "no", F.array(*[F.col(s).bitwiseAND(low) for s in names]).alias("samples")))


def as_text(samples: Column) -> Column:
    """A fingerprint as hex digits, eight for each sample; empty for a text without words."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, from 0 to 1; two texts without words are alike."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda e: e)
    return F.size(same) / F.size(a)


def in_blocks(docs: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Rows of ``doc_id, text`` in blocks of neighbouring ids, each ending with a guest.

    The guest is the document that follows the block's last one; after the last document
    comes the first.  Block borders are approximate quantiles of the ids.
    """
    ids = docs.select("doc_id")
    count = max(1, ids.count() // block_docs)
    borders = sorted(set(docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.25 / count))) if count > 1 else []
    borders = [int(b) for b in borders]
    # Few blocks share a search step, so that a row compares with few borders.
    stride = max(1, math.isqrt(len(borders)))
    heads, groups = borders[::stride], [borders[i:i + stride] for i in range(0, len(borders), stride)]
    block = F.lit(0)
    if borders:
        head = F.size(F.filter(F.lit(heads), lambda b: b <= F.col("doc_id")))
        within = F.size(F.filter(F.get(F.lit([[borders[0]], *groups]), F.col("head")), lambda b: b <= F.col("doc_id")))
        block = F.when(F.col("head") == 0, 0).otherwise((F.col("head") - 1) * stride + within)
        docs, ids = docs.withColumn("head", head), ids.withColumn("head", head)
    first = sorted((r["first"], r["block"]) for r in ids.where("doc_id is not null")
                   .groupBy(block.alias("block")).agg(F.min("doc_id").alias("first")).collect())
    host = F.lit(None).cast("int")
    if first:
        before = [b for _, b in first[-1:] + first[:-1]]
        hosts = docs.sparkSession.range(1).select(F.explode(F.arrays_zip(
            F.lit([f for f, _ in first]).alias("id"), F.lit(before).alias("host"))).alias("h")).select("h.id", "h.host")
        docs = docs.join(F.broadcast(hosts), F.col("doc_id") == F.col("id"), "left")
        host = F.col("host")
    places = F.array_compact(F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")),
                                     F.when(host.isNotNull(), F.struct(host.alias("block"), F.lit(True).alias("guest")))))
    return (docs.select("doc_id", "text", F.explode(places).alias("p"))
            .select("p.block", "p.guest", "doc_id", "text").repartition(len(borders) + 1, "block"))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced.

    The last half of the characters gives way to as many of the next document's first
    characters, in order of ``doc_id``; after the last document comes the first.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint`` and the likeness
    of the fingerprint to the edited text's and to the next document's.  A null text
    counts as empty.  Rows that share an id follow each other in order of their texts, and rows
    without an id come first.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Places are computed twice, so rows that share an id need an order too.
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half),
                      F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    both = F.array(F.struct(F.lit(0).alias("kind"), F.col("text")), F.struct(F.lit(1).alias("kind"), edited.alias("text")))
    placed = in_blocks(texts).withColumns({"next": F.lead("text").over(order), "place": F.row_number().over(order)})
    versions = (placed.select("block", "place", F.explode(both).alias("v"))
                .select("block", F.floor(F.col("place") / SET_DOCS).alias("set"),
                        (F.col("place") % SET_DOCS * 2 + F.col("v.kind")).alias("no"), "v.text"))
    follow = Window.partitionBy("block").orderBy("set", "no")
    found = (sample_terms(versions)
             .withColumn("edited", F.lead("samples", 1).over(follow)).withColumn("next", F.lead("samples", 2).over(follow))
             .where("no % 2 = 0")
             .select("block", (F.col("set") * SET_DOCS + F.col("no") / 2).cast("int").alias("place"),
                     as_text(F.col("samples")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                     likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
                     likeness(F.col("samples"), F.col("next")).alias("near_next")))
    return (placed.where("not guest")
            .select("block", "place", "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
            .join(found, ["block", "place"]).drop("block", "place"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_with_edits(read_table(spark, root, "documents"))
