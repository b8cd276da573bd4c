"""Toxicity scores from a learned lexicon, matched with misspellings and in context."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Memo, class_sample, fold, keep_rows, logistic, logit, sigmoid
from ledgerline.sources.tables import read_table

FOLDS = 5
# Labelled documents of each class that the lexicon and the weights are fitted on.
SAMPLE_ROWS = 6000
# A term occurs after this many different words in toxic documents, and is this many
# times as frequent there as in clean ones.
MIN_CONTEXTS, MIN_LIFT = 4, 30
STEM_LENGTHS = (4, 5, 6)
MIN_TERM, MIN_MISSPELLED = 4, 5
WINDOW = 8

EXACT, MISSPELLED, STEM = 1, 2, 3
OPENING, CLOSING = "\"'“„«‘", "\"'”“»’"
WORD_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
LETTERS = re.compile(r"[^\W\d_]+")

SCORE_SCHEMA = "doc_id long, score double, terms long, misspelled long, quoted long"


class FuzzyLexicon:
    """A trie of terms run together with a Levenshtein automaton of distance one.

    A state is the set of (trie node, edits) that a word's letters so far can lead to;
    states and their transitions are made when first needed.  ``stems`` match at the
    start of a word without edits.
    """

    def __init__(self, terms: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stem_ends = {self._add(s) for s in stems}
        for term in terms:
            self.ends[self._add(term)] = len(term)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[int] = []
        self._number(frozenset())
        self.start = self._number(self._close({(0, 0)}))

    def _add(self, term: str) -> int:
        node = 0
        for c in term:
            if c not in self.children[node]:
                self.children[node][c] = len(self.children)
                self.children.append({})
            node = self.children[node][c]
        return node

    def _close(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out a letter of a term."""
        return frozenset(states | {(child, 1) for node, edits in states if not edits
                                   for child in self.children[node].values()})

    def _step(self, states: frozenset, c: str) -> frozenset:
        after = {(self.children[node][c], edits) for node, edits in states if c in self.children[node]}
        after |= {(node, 1) for node, edits in states if not edits}
        after |= {(child, 1) for node, edits in states if not edits for child in self.children[node].values()}
        return self._close(after)

    def _number(self, states: frozenset) -> int:
        """The state's number, new if it wasn't met before; the empty state is 0."""
        number = self.numbers.setdefault(states, len(self.states))
        if number == len(self.states):
            edits = {e for node, e in states if node in self.ends and (not e or self.ends[node] >= MIN_MISSPELLED)}
            self.states.append(states)
            self.steps.append({})
            self.found.append(STEM if any(not e and node in self.stem_ends for node, e in states)
                              else EXACT if 0 in edits else MISSPELLED if edits else 0)
        return number

    def match(self, word: str) -> int:
        """EXACT, MISSPELLED or 0."""
        state, steps, found = self.start, self.steps, self.found
        for c in word:
            after = steps[state].get(c)
            if after is None:
                after = steps[state][c] = self._number(self._step(self.states[state], c))
            if not after or found[after] == STEM:
                return EXACT if after else 0
            state = after
        return found[state]


def matcher(terms: list[str], stems: list[str]) -> Memo:
    """Maps a lower-case token to EXACT, MISSPELLED or 0, remembering distinct tokens."""
    lexicon = FuzzyLexicon(terms, stems)

    def match(token: str) -> int:
        core = WORD_EDGES.sub("", token)
        found = lexicon.match(core) if len(core) >= MIN_TERM else 0
        if not found and not core.isalpha():
            found = max((lexicon.match(w) for w in LETTERS.findall(core) if len(w) >= MIN_TERM), default=0)
        return found

    return Memo(match)


@lru_cache(maxsize=1)
def _shared_matcher(terms: tuple[str, ...], stems: tuple[str, ...]) -> Memo:
    """The matcher of a lexicon, kept until a task ends."""
    return matcher(list(terms), list(stems))


def count_matches(text: str | None, matches: Memo) -> tuple[int, int, int]:
    """Matches of terms, of misspelled terms, and of either inside a quotation.

    A match is quoted if a quotation opens within the few words before it and closes
    within the few words after it.
    """
    tokens = (text or "").lower().split()
    kinds = list(map(matches.__getitem__, tokens))
    counts = [0, 0, 0]
    if any(kinds):
        for i, kind in enumerate(kinds):
            if kind:
                opened = any(t[0] in OPENING for t in tokens[max(0, i - WINDOW):i + 1])
                closed = opened and any(t.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for t in tokens[i:i + WINDOW + 1])
                counts[2 if closed else kind - 1] += 1
    return counts[0], counts[1], counts[2]


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(counts), counts[:, :2].sum(1) > 0])


def learn_lexicon(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Terms and stems typical of toxic documents in ``text, toxic``.

    Words are weighed by the number of different words they follow, not by documents,
    so that copies of one toxic document don't make all its words terms.  A stem is
    the start shared by several such words.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pairs = F.zip_with(words, F.concat(F.array(F.lit("")), words),
                       lambda w, before: F.struct(w.alias("w"), before.alias("before")))
    contexts = (sample.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.w", "p.before")
                .where(F.length("w") >= MIN_TERM)
                .groupBy("w", "before").agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("c")))
    table = (contexts.groupBy("w").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).persist())
    total = table.agg(F.sum("t"), F.sum("c")).first()
    if not total[0]:
        table.unpersist()
        return [], []
    lift = (F.col("t") / total[0]) / ((F.col("c") + 0.5) / ((total[1] or 0) + 1))
    typical = (F.col("t") >= MIN_CONTEXTS) & (lift >= MIN_LIFT)
    terms = table.where(typical).select("w").collect()
    starts = F.array(*[F.substring("w", 1, n) for n in STEM_LENGTHS])
    stems = (table.select(F.explode(F.array_distinct(starts)).alias("w"), "t", "c")
             .groupBy("w").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.sum((F.col("t") > 0).cast("int")).alias("n"))
             .where(typical & (F.col("n") >= MIN_CONTEXTS)).select("w").collect())
    table.unpersist()
    return sorted(r["w"] for r in terms), sorted(r["w"] for r in stems)


def learn_scorer(docs: DataFrame, labels: DataFrame,
                 sample_rows: int = SAMPLE_ROWS) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Learn a function from texts to their scores and match counts.

    Fits the lexicon and the weights on about ``sample_rows`` labelled documents of each
    class, all outside the held-out fold 0.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = class_sample(known.where(fold(F.col("doc_id"), FOLDS) != 0), "doc_id", "toxic", sample_rows)
    sample = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
              .where(F.col("text").isNotNull()).select("text", "toxic"))
    terms, stems = learn_lexicon(sample)

    def count(texts: pa.Array) -> np.ndarray:
        matches = _shared_matcher(tuple(terms), tuple(stems))
        return np.array([count_matches(t.as_py(), matches) for t in texts], "i8").reshape(-1, 3)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("toxic"), *(pa.array(np.ascontiguousarray(c)) for c in count(batch.column("text")).T)]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "terms", "misspelled", "quoted"])

    seen = sample.mapInArrow(counted, "toxic int, terms long, misspelled long, quoted long").toPandas()
    y = seen.pop("toxic").to_numpy(float)
    weights = logistic(_features(seen.to_numpy(float)), y, ridge=0.1) if y.any() else np.array([0.0] * 4 + [-30.0])

    def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = count(texts)
        return sigmoid(logit(_features(counts.astype(float)), weights)), counts

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and match counts for every row of ``docs``.

    Only the text enters the score; documents of the held-out fold have no part in the
    learning.  Null and empty texts have no match and get the score of such documents;
    without any toxic label every score is about 0.  Repeated rows are scored each.
    """
    score = learn_scorer(docs, labels, sample_rows)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts = score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), *(pa.array(np.ascontiguousarray(c)) for c in counts.T)],
                ["doc_id", "score", "terms", "misspelled", "quoted"])
        _shared_matcher.cache_clear()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, SCORE_SCHEMA)
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms", "misspelled", "quoted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half."""
    score = learn_scorer(docs, labels)
    return keep_rows(docs, ["text"], lambda batch: score(batch.column(0))[0] < 0.5, _shared_matcher.cache_clear)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
