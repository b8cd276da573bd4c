import collections
import hashlib
import itertools
import os
import re

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, fingerprints, packing, repeated_text, simhash


def _texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_bpe_equals_the_public_library_and_decodes(odd_texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.ranks_of(byte_bpe.read_ranks(path)))
    texts = _texts(odd_texts)
    encoded = byte_bpe.encode_texts(odd_texts, path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {d: library.encode_ordinary(t) for d, t in texts.items()}
    decoded = byte_bpe.decode_ids(encoded, path)
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()} == texts


def test_bpe_merges_each_of_many_words_once(monkeypatch):
    """The words, made up for this test, come twice; each is merged the first time only."""
    merged = []
    monkeypatch.setattr(byte_bpe, "merge_ranked", lambda word, ranks: merged.append(word) or (0,))
    encoder, _ = byte_bpe._codec(b"YQ== 0")
    text = " ".join("w" + "".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(150_000))
    assert encoder(text) == encoder(text) and len(merged) == len(set(merged)) == 150_000


def test_packing_places_every_token_once_without_padding(odd_texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    expect = {d: [*library.encode(t, add_special_tokens=False).ids, 0] for d, t in _texts(odd_texts).items()}
    rows = packing.pack_documents(odd_texts, path, group_tokens=2000).collect()
    got, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        ids = memoryview(bytes(r["ids"])).cast("I").tolist()
        assert len(ids) == r["length"] and r["doc_tokens"] == len(expect[r["doc_id"]])
        got[r["doc_id"]][r["start"]] = ids
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: [i for s in sorted(p) for i in p[s]] for d, p in got.items()} == expect
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)][:len(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints(odd_texts):
    got = {r["doc_id"]: r["fingerprint"] for r in simhash.near_duplicates(odd_texts).collect()}
    assert got == {d: f"{_fingerprint(t):016x}" for d, t in _texts(odd_texts).items()}


@pytest.mark.parametrize("tile", [8, 2048])
def test_simhash_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    base = [0, 0x0123456789ABCDEF, 0xFFFFFFFFFFFFFFFF]
    fps = sorted({b ^ (1 << i) ^ (1 << j) for b in base for i in range(0, 64, 7) for j in range(0, 64, 9)})
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "fp long"))

    def groups(pairs):
        parent = {f: f for f in fps}

        def root(f):
            while parent[f] != f:
                f = parent[f]
            return f

        for a, b in pairs:
            a, b = root(a % (1 << 64)), root(b % (1 << 64))
            parent[max(a, b)] = min(a, b)
        return {f: root(f) for f in fps}

    found = [(r["a"], r["b"]) for r in links.collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in found)
    assert groups(found) == groups((a, b) for a, b in itertools.combinations(fps, 2) if (a ^ b).bit_count() <= 2)


def _without_repeats(texts):
    seen, expect = set(), {}
    for doc, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        runs = sum(1 for _ in re.finditer(b"\1+", gone))
        expect[doc] = (bytes(c for c, g in zip(data, gone) if not g), runs)
    return expect


def _kept(docs):
    return {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in repeated_text.remove_repeats(docs).collect()}


def test_repeats_equal_brute_force(spark, odd_texts):
    passage = "A passage of some length that several documents share, each with other words around it, and more of it."
    extra = spark.createDataFrame([(100 + i, f"{i} {passage * (1 + i % 2)} {i * 7}") for i in range(12)], odd_texts.schema)
    docs = odd_texts.union(extra)
    assert _kept(docs) == _without_repeats(_texts(docs))


def test_records_with_a_recurring_phrase_keep_their_own_values(spark):
    """Logs, made up for this test, that differ only between their first and last records."""
    phrase = "request served by cache 0657, status"  # hashes lower than all else, so a log is a single block
    logs = [[f"{phrase} {n:05}\n" for n in range(60)] for _ in range(12)]
    for d, log in enumerate(logs):
        log[25:35] = [f"{phrase} {d:02}{n:03}\n" for n in range(900, 910)]
    docs = spark.createDataFrame([(d, "".join(log)) for d, log in enumerate(logs)], "doc_id long, text string")
    assert _kept(docs) == _without_repeats(_texts(docs))


def test_blocks_around_a_common_phrase_are_compared_in_small_groups(spark, odd_texts, monkeypatch):
    """Different texts around one phrase or passage, made up for this test, some of them repeated."""
    match = repeated_text._match_contexts

    def small_only(batches):
        batches, sizes = list(batches), collections.Counter()
        for batch in batches:
            for least, piece in zip(batch.column("least").to_pylist(), batch.column("piece").to_pylist()):
                sizes[least] += len(piece)
        assert max(sizes.values(), default=0) <= 2000
        return match(iter(batches))

    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 2000)
    monkeypatch.setattr(repeated_text, "_match_contexts", small_only)
    around = [hashlib.sha256(bytes([i])).hexdigest() for i in range(200)]
    phrase = "all rights reserved by the publisher of this text"
    passage = f"{phrase}, who may be asked for a licence to copy, change or print any part of it at the usual price"
    texts = [f"{a} {phrase if i % 3 else passage} {a[::-1]}" for i, a in enumerate(around)]
    texts += [f"{i} {a[30:]} {phrase} {a[:30:-1]}" for i, a in enumerate(around[:9])]
    docs = odd_texts.union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], odd_texts.schema))
    assert _kept(docs) == _without_repeats(_texts(docs))


def test_fingerprints_estimate_weighted_jaccard(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[i:i + 40] * (1 + i % 3)) for i in range(20)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_with_edits(docs).collect()}
    errors = []
    for d, text in enumerate(texts):
        text, after = text or "", texts[(d + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[d]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[d]["n_chars"] == len(text)
        a, b = (collections.Counter(t.split()) for t in (text, after))
        if a or b:
            errors.append(got[d]["near_next"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.06 and max(map(abs, errors)) < 0.3
    assert got[20]["fingerprint"] == got[21]["fingerprint"]


def test_texts_of_a_set_share_the_terms_that_they_hold_equally_often(spark):
    """A sample's candidate is computed for each of these rows, so common words cost little."""
    rows = [(0, 0, 0, "the end"), (0, 0, 1, "The end, the"), (0, 0, 62, "the start"), (0, 1, 0, "the end"), (0, 1, 3, "...")]
    texts = spark.createDataFrame(rows, "block int, set long, no int, text string")
    found = collections.Counter((r["set"], r["holders"]) for r in fingerprints.shared_terms(texts).collect())
    assert found == {(0, 1 | 1 << 62): 1, (0, 2): 1, (0, 3): 1, (0, 1 << 62): 1, (1, 1): 2, (1, 8): 1}


@pytest.mark.parametrize("operator", [simhash.near_duplicates, repeated_text.remove_repeats, fingerprints.fingerprint_with_edits])
def test_empty_tables_give_no_rows(odd_texts, operator):
    assert operator(odd_texts.limit(0).withColumn("score", F.lit(1))).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark, tokenizers):
    """Every row gives a result, and of equal rows one keeps its text."""
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(1, long), (1, long), (1, long), (1, "another text under the same id"), (None, long), (None, None), (2, "of its own")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, place int, row string")
    cut = repeated_text.without_repeats(docs)
    assert cut.columns == docs.columns
    by_text = collections.Counter((r["doc_id"], r["text"]) for r in cut.collect())
    assert by_text == {(1, long): 1, (1, ""): 2, (1, rows[3][1]): 1, (None, ""): 2, (2, "of its own"): 1}
    packed = packing.pack_documents(docs, os.path.join(tokenizers, "byte_bpe_50k.json")).where("start = 0").collect()
    assert collections.Counter(r["doc_id"] for r in packed) == {1: 4, None: 2, 2: 1}
    assert fingerprints.fingerprint_with_edits(docs).count() == len(rows)
    kept = simhash.without_near_duplicates(docs.where("doc_id is null or doc_id = 2"))
    assert kept.count() == 3 and kept.columns == docs.columns
