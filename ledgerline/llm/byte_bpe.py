"""Byte-level BPE: encode texts by a table of ranks, and decode the ids again.

A text is split into words by the vocabulary's split pattern.  Each distinct word is
encoded once per worker by folding ranked merges over its bytes; a text is then the
concatenation of its words' ids.  Decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Memo
from ledgerline.sources.tables import read_table

# The split pattern of the vocabularies.  White space means Unicode's White_Space property.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
SPLIT = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

# A blank inside or at the end of a run of white space: there, cutting a text before
# each blank could part what the split pattern keeps together.
RUN_OF_BLANKS = re.compile(r"\s (?:\s|\Z)")

LONG_WORD = 300
# Distinct words whose ids a worker remembers, about 250 bytes each.  Texts in several languages
# hold more words than fit a small memory, which would then be encoded again and again.
REMEMBERED_WORDS = 400_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 byte string and its id."""
    with open(path, "rb") as f:
        return f.read()


def ranks_of(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}


def ranks_from_json(content: bytes) -> dict[bytes, int]:
    """Ranks from a tokenizer description whose vocabulary writes bytes as characters.

    Printable bytes stand for themselves; the others are numbered from code point 256.
    """
    model = json.loads(content)
    special = {t["content"] for t in model.get("added_tokens", []) if t.get("special")}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i
            for token, i in model["model"]["vocab"].items() if token not in special}


def merge_ranked(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one word: join the neighbours of lowest rank, leftmost first, until none joins."""
    if word in ranks:
        return (ranks[word],)
    if len(word) > LONG_WORD:
        return _merge_long(word, ranks)
    none = len(ranks) + 1
    get = ranks.get
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs:
        best = min(pairs)
        if best == none:
            break
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], none)
    return tuple(ranks[p] for p in parts)


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges with a heap, so that a word of a million bytes stays feasible."""
    n = len(word)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    alive = [True] * n
    heap = []

    def offer(i: int) -> None:
        j = end[i]
        if j < n:
            rank = ranks.get(word[i:end[j]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, j, end[j]))

    for i in range(n):
        offer(i)
    while heap:
        _, i, j, stop = heapq.heappop(heap)
        if not alive[i] or end[i] != j or not alive[j] or end[j] != stop:
            continue
        alive[j] = False
        end[i] = stop
        if stop < n:
            before[stop] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return tuple(out)


class WordEncoder:
    """Encodes texts, remembering what ``encode`` returned for each distinct word.

    ``encode`` takes a text and returns its ids in any form that the caller can
    concatenate.  Texts are cut before each blank, which is always a word boundary
    unless the blank stands within a longer run of white space; such texts are cut
    by the split pattern.  ``remembered`` bounds the words kept of either kind.
    """

    def __init__(self, encode, remembered: int = 100_000):
        self.words = Memo(encode, remembered)
        self.after_blank = Memo(lambda w: encode(" " + w), remembered)

    def __call__(self, text: str) -> list:
        if not text:
            return []
        if RUN_OF_BLANKS.search(text):
            return list(map(self.words.__getitem__, SPLIT.findall(text)))
        first, *rest = text.split(" ")
        head = [self.words[first]] if first else []
        return head + list(map(self.after_blank.__getitem__, rest))


@lru_cache(maxsize=2)
def _codec(content: bytes) -> tuple[WordEncoder, dict[int, bytes]]:
    """Encoder and decoding table of a rank file; kept while a worker process lives."""
    ranks = ranks_of(content)
    merged = Memo(lambda word: merge_ranked(word.encode("utf-8"), ranks), REMEMBERED_WORDS)
    encoder = WordEncoder(lambda text: tuple(chain.from_iterable(map(merged.__getitem__, SPLIT.findall(text)))),
                          REMEMBERED_WORDS)
    return encoder, {i: piece for piece, i in ranks.items()}


def _ids(encoder: WordEncoder, text: str | None) -> list[int]:
    return list(chain.from_iterable(encoder(text or "")))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of int) of every row; a null text counts as empty."""
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _codec(content.value)
        for batch in batches:
            ids = pa.array((_ids(encoder, t) for t in batch.column(1).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text)).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``doc_id``, ``decoded`` (binary): the byte strings of the ids, concatenated."""
    content = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = _codec(content.value)
        for batch in batches:
            out = [b"".join(map(pieces.__getitem__, i or ())) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())],
                                             ["doc_id", "decoded"])

    return encoded.select("doc_id", ids).mapInArrow(decode, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode its ids in one pass, returning digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``.  A null text counts as empty; repeated rows give
    repeated results.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = _codec(content.value)
        decimal = {i: str(i) for i in pieces}
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column(1):
                ids = _ids(encoder, value.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(b"".join(map(pieces.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, root, "documents"),
                      os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
