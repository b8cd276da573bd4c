"""Document quality by co-training a text classifier and a page-metadata classifier.

Each view learns from labelled documents, then labels the unlabelled ones it is surest
of for the other view, over several rounds.  The two calibrated views are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import class_sample, fold, keep_rows, logistic, logit, sigmoid
from ledgerline.sources.tables import read_table

FOLDS = 5
# Labelled documents of each class, and unlabelled documents, that the views learn from.
SAMPLE_ROWS = 3000
ROUNDS = 4
# Share of the unlabelled documents that a view may label in a round, and how sure it is.
SHARE, SURE = 0.1, 0.95

# Classes of characters whose neighbourhoods describe a text.
CLASSES = [b" ", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
           b".,", b";:", b"!?", b"\"'`", b"()[]{}", b"|/\\", b"<>=+", b"#$%&*@^~_", b"-"]
CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _number, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _number
KINDS = len(CLASSES) + 1
HASHED = 32


def text_view(text: str | None) -> np.ndarray:
    """Shares of each pair of neighbouring character classes in the whole text, on a log scale."""
    c = CLASS_OF[np.frombuffer((text or "").encode("utf-8"), np.uint8)]
    pairs = np.bincount(c[:-1].astype(np.int16) * KINDS + c[1:], minlength=KINDS * KINDS)
    return np.log1p(1000 * pairs / max(len(c) - 1, 1)).astype("f4")


def metadata_view(lang: str | None, source: str | None, text: str | None) -> np.ndarray:
    """Language and source by hash, the page's length, and how it is laid out in lines."""
    out = np.zeros(HASHED + 4, "f4")
    for name, value in (("lang", lang), ("source", source)):
        out[zlib.crc32(f"{name}={value}".encode()) % HASHED] = 1
    text = text or ""
    lines = text.count("\n") + 1
    blanks = text.count(" ") + lines
    out[HASHED:] = np.log1p([len(text), lines, len(text) / lines, len(text) / blanks])
    return out


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = batch.column("text").to_pylist()
    a = np.array([text_view(t) for t in texts], "f4").reshape(len(texts), -1)
    b = [metadata_view(*row) for row in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts)]
    return a, np.array(b, "f4").reshape(len(texts), -1)


def co_train(views: list[np.ndarray], label: np.ndarray, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights of each view; ``label`` is 1, 0, or NaN for unlabelled rows."""
    known = [label.copy() for _ in views]
    for _ in range(rounds):
        before = [np.isnan(k).sum() for k in known]
        weights = [logistic(v[~np.isnan(k)], k[~np.isnan(k)]) for v, k in zip(views, known)]
        for own, other in ((0, 1), (1, 0)):
            p = sigmoid(logit(views[own], weights[own]))
            sure = np.flatnonzero(np.isnan(known[other]) & (np.maximum(p, 1 - p) >= SURE))
            most = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")[:int(SHARE * len(label)) + 1]]
            known[other][most] = p[most] >= 0.5
        if [np.isnan(k).sum() for k in known] == before:
            break
    return [logistic(v[~np.isnan(k)], k[~np.isnan(k)]) for v, k in zip(views, known)]


def fit(views: list[np.ndarray], label: np.ndarray) -> tuple[list[np.ndarray], np.ndarray] | None:
    """View weights, and the weights that calibrate and combine their scores.

    A fifth of the labelled rows is kept out of the co-training for the calibration.
    None if the labels have fewer than two classes.
    """
    labelled = np.flatnonzero(~np.isnan(label))
    if len(np.unique(label[labelled])) < 2:
        return None
    apart = labelled[::5]
    hidden = label.copy()
    hidden[apart] = np.nan
    if len(np.unique(hidden[~np.isnan(hidden)])) < 2:
        hidden = label
    weights = co_train(views, hidden)
    scores = np.column_stack([logit(v[apart], w) for v, w in zip(views, weights)])
    return weights, logistic(scores, label[apart], ridge=0.1)


def _pages() -> list[Column]:
    return [F.col("text"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source")]


def learn_scorer(docs: DataFrame, labels: DataFrame,
                 sample_rows: int = SAMPLE_ROWS) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Learn a function from ``text, lang, source`` to three rows: combined score and both views'.

    Learns from about ``sample_rows`` labelled documents of each class outside the
    held-out fold 0, and as many unlabelled ones.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    known = labels.select(doc_id, F.col("quality").cast("double").alias("quality")).where(fold(F.col("doc_id"), FOLDS) != 0)
    chosen = class_sample(known, "doc_id", "quality", sample_rows)
    others = class_sample(docs.select(doc_id, F.lit(0).alias("all")).where(fold(F.col("doc_id"), FOLDS) != 0),
                          "doc_id", "all", sample_rows)
    ids = (chosen.union(others.select("doc_id", F.lit(None).cast("double")))
           .groupBy("doc_id").agg(F.max("quality").alias("quality")))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array([x.tobytes() for x in v], pa.binary()) for v in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *views], ["quality", "a", "b"])

    sample = (docs.select(doc_id, *_pages()).join(F.broadcast(ids), "doc_id")
              .select("quality", "text", "lang", "source")
              .mapInArrow(described, "quality double, a binary, b binary").toPandas())
    model = None
    if len(sample):
        views = [np.array([np.frombuffer(x, "f4") for x in sample[c]], float) for c in ("a", "b")]
        model = fit(views, sample["quality"].to_numpy(float))

    def score(batch: pa.RecordBatch) -> np.ndarray:
        if model is None or not batch.num_rows:
            return np.ones((3, batch.num_rows))
        weights, combine = model
        z = np.column_stack([logit(v, w) for v, w in zip(_views(batch), weights)])
        return np.vstack([sigmoid(logit(z, combine)), sigmoid(z.T)])

    return score


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted, text_score, metadata_score`` for every row of ``docs``.

    The score is the probability of good quality.  Missing metadata count as a value of
    their own, a null text as empty; with fewer than two classes of labels every score is
    1, so nothing is rejected.  Repeated rows are scored each.
    """
    score = learn_scorer(docs, labels, sample_rows)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, score(batch))],
                                             ["doc_id", "score", "text_score", "metadata_score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_pages())
            .mapInArrow(scored, "doc_id long, score double, text_score double, metadata_score double")
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_score", "metadata_score"))


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose quality scores one half or more."""
    score = learn_scorer(docs, labels)
    return keep_rows(docs, ["text", "lang", "source"], lambda batch: score(batch)[0] >= 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
