"""Language identification by prediction by partial matching over bytes.

For each language a tree of byte contexts up to three bytes long gives the code length
of the next byte; a byte not seen in a context costs an escape and is looked up in the
next shorter one.  The language that codes a text in the fewest bits is its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import class_sample, fold
from ledgerline.sources.tables import read_table

FOLDS, HELD_OUT = 4, 2
# Documents of each language that the statistics are counted on.
SAMPLE_ROWS = 2000
ORDER = 3
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
PAD = b"\n" * ORDER
STEP = 1 << 20


def _bytes(text: str | None) -> np.ndarray:
    """The text in lower case as bytes, after line ends that serve as first contexts."""
    return np.frombuffer(PAD + (text or "").lower().encode("utf-8"), np.uint8)


def _runs(b: np.ndarray) -> np.ndarray:
    """Each run of four bytes as a number."""
    b = b.astype(np.int64)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def count_contexts(sample: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each run of four bytes occurs in ``text`` by language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams.setdefault(lang, []).append(_runs(_bytes(text.as_py())))
            for lang, parts in grams.items():
                values, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(n)],
                    ["lang", "gram", "n"])

    return (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ByteModel:
    """Frozen code lengths of each byte after the bytes before it, by language.

    Only byte runs that were counted are stored, so the size follows the sample.
    """

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.langs = langs
        # For each order: known runs with their code lengths, and known contexts with their escapes.
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        shorter = np.full((1, len(langs)), np.log(256.0))
        for order in range(ORDER + 1):
            runs, where = np.unique(gram & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            counts = np.zeros((len(runs), len(langs)))
            np.add.at(counts, (where, lang), n)
            contexts, of = np.unique(runs >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, of, counts)
            np.add.at(kinds, of, counts > 0)
            escape = np.where(total > 0, np.log(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
            if order:
                known, costs = self.tables[-1][:2]
                shorter = costs[np.searchsorted(known, runs & (1 << 8 * order) - 1)]
            cost = np.where(counts > 0, np.log(np.maximum(total + kinds, 1)[of] / np.maximum(counts, 1)), escape[of] + shorter)
            self.tables.append((runs, cost, contexts, escape))

    def code_lengths(self, text: str | None) -> np.ndarray:
        """Nats that each language needs for the whole text."""
        b = _bytes(text)
        total = np.zeros(len(self.langs))
        for i in range(0, len(b) - ORDER, STEP):
            # Their order has no part in the sum, and sorted runs are found faster.
            runs = np.sort(_runs(b[i:i + STEP + ORDER]))
            for order in reversed(range(ORDER + 1)):
                known, cost, contexts, escape = self.tables[order]
                if order < ORDER:
                    runs = np.sort(runs & (1 << 8 * (order + 1)) - 1)
                at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                found = known[at] == runs
                total += cost[at[found]].sum(0)
                # Other bytes cost an escape, if the context is known, and are looked up in the shorter one.
                runs = runs[~found]
                before = runs >> 8
                at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
                total += escape[at[contexts[at] == before]].sum(0)
            total += len(runs) * np.log(256.0)
        return total


def learn_model(sample: DataFrame) -> ByteModel | None:
    """The byte model of ``text, lang``; None without rows."""
    counts = count_contexts(sample).toPandas()
    if not len(counts):
        return None
    langs = sorted(counts["lang"].unique())
    lang = counts["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy()
    return ByteModel(langs, lang, counts["gram"].to_numpy(), counts["n"].to_numpy(float))


def identify_language(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    Learns from about ``sample_rows`` documents of each ``lang``, none of them of the
    held-out fold; only the text enters a prediction.  The score is the share of the
    chosen language if each language weighs by the probability it gives the text.
    Texts that are null or have no letter get ``und`` with score 0, and so does every
    text if no document has a language.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    sample = class_sample(known.where((fold(F.col("doc_id"), FOLDS) != HELD_OUT) & F.col("text").isNotNull()),
                          "doc_id", "lang", sample_rows)
    model = docs.sparkSession.sparkContext.broadcast(learn_model(sample))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            langs, scores = [], []
            for value in batch.column(1):
                text = value.as_py()
                if m is None or not text or not LETTER.search(text):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cost = m.code_lengths(text)
                best = int(cost.argmin())
                langs.append(m.langs[best])
                scores.append(float(1 / np.exp(np.maximum(cost[best] - cost, -700)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_language(read_table(spark, root, "documents"))
