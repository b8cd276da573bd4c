"""Pack documents into fixed-length training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import SPLIT_PATTERN, WordEncoder, ranks_from_json, read_ranks
from ledgerline.llm.common import SLICE_ROWS
from ledgerline.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
# Tokens that one task holds and packs together; 4 bytes each.
GROUP_TOKENS = 1 << 22
# Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.  At 1024 tokens the
# attention term weighs about as much as the linear layers.
LINEAR, QUADRATIC = 1.0, 1.0 / 1024

PACKED_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long, padded_length long")


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> WordEncoder:
    vocabulary = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN,
                                   mergeable_ranks=ranks_from_json(content), special_tokens={})
    return WordEncoder(lambda text: np.array(vocabulary.encode_ordinary(text), "<u4").tobytes())


def assign(lengths: list[int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths in sequences that leave no padding.

    Longest first, each document goes to the sequence of lowest cost that has room,
    and what does not fit there goes on to the next.  The last tokens fill sequences
    whose lengths are powers of two, which need no padding.  Returns (document, start,
    length, sequence, offset); sequences are numbered from 0.
    """
    total = sum(lengths)
    room = [sequence_tokens] * (total // sequence_tokens)
    room += [1 << b for b in reversed(range(sequence_tokens.bit_length())) if total % sequence_tokens >> b & 1]
    sizes = list(room)
    heap = [(0.0, s) for s in range(len(room))]
    placed = []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc]:
            cost, s = heap[0]
            n = min(room[s], lengths[doc] - start)
            placed.append((doc, start, n, s, sizes[s] - room[s]))
            room[s] -= n
            start += n
            if room[s]:
                heapq.heapreplace(heap, (cost + LINEAR * n + QUADRATIC * n * n, s))
            else:
                heapq.heappop(heap)
    return placed


def pack_documents(docs: DataFrame, vocabulary_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenize every text, end it with the separator id 0 and pack it with others.

    One row per piece: the document, where the piece starts in it, its length and ids
    (little-endian unsigned 32-bit), the document's tokens, and its place in a
    sequence.  ``sequence_tokens`` is a power of two.  Each task packs its own
    documents in groups of about ``group_tokens`` tokens, so nothing is shuffled and
    no group grows with the input.  A null or empty text is the separator alone;
    repeated rows, and rows without an id, are packed each; an empty table gives no rows.  Sequence ids are
    unique and come from the input partition, so a task that runs again gives the
    same ids.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))
    end = np.array([SEPARATOR], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        next_id = TaskContext.get().partitionId() << 36
        ids, data, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            lengths = [len(d) // 4 for d in data]
            rows = assign(lengths, sequence_tokens)
            doc, start, length, sequence, offset = (np.array(c, "i8") for c in zip(*rows))
            size = np.bincount(sequence, length).astype("i8")
            numbers = [pa.array(c) for c in (start, length, np.array(lengths, "i8")[doc], next_id + sequence, offset, size[sequence])]
            numbers.insert(0, pa.array(ids, pa.int64()).take(pa.array(doc)))
            next_id += len(size)
            for at in range(0, len(rows), SLICE_ROWS):
                pieces = pa.array((data[d][4 * s:4 * (s + n)] for d, s, n, _, _ in rows[at:at + SLICE_ROWS]), pa.binary())
                columns = [c.slice(at, SLICE_ROWS) for c in numbers]
                yield pa.RecordBatch.from_arrays([*columns[:3], pieces, *columns[3:]], names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                data.append(b"".join(encoder(text.as_py() or "")) + end)
                held += len(data[-1]) // 4
                if held >= group_tokens:
                    yield from packed()
                    ids, data, held = [], [], 0
        if data:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; each piece's ids are given by their CRC-32."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")
