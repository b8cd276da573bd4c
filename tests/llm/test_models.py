import collections
import hashlib
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, embedding_dedup, language_id, quality, toxicity
from ledgerline.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _accuracy(scored, labels, label, predicted):
    rows = scored.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id").select(label, predicted).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, root):
    scored = toxicity.document_toxicity(spark, root)
    assert _accuracy(scored, read_table(spark, root, "labels"), "toxic", "predicted") > 0.95


def test_quality_on_held_out_documents(spark, root):
    scored = quality.document_quality(spark, root)
    assert _accuracy(scored, read_table(spark, root, "labels"), "quality", "predicted") > 0.9


def test_language_on_held_out_documents(spark, root):
    docs = read_table(spark, root, "documents").select("doc_id", "lang")
    assert _accuracy(language_id.document_languages(spark, root), docs, "lang", "lang_pred") > 0.98


def test_misspelled_and_quoted_terms():
    matches = toxicity.matcher(["idiot", "scum"], ["moro"])
    assert [matches[w] for w in ("idiot", "idi0t", "idot", "idiott!", "scun", "morons", "ideas", "")] == [1, 2, 2, 2, 0, 1, 0, 0]
    # made up for this test
    assert toxicity.count_matches('They said "you idiot" to him. Idiot!', matches) == (1, 0, 1)


def test_models_on_odd_texts_and_without_labels(odd_texts):
    docs = odd_texts.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s"), "score": F.lit(9)})
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"), F.lit(None).cast("int").alias("quality"))
    n = docs.count()
    assert toxicity.score_toxicity(docs, labels).where("predicted = 0").count() == n
    assert quality.score_quality(docs, labels).where("predicted = 1").count() == n
    assert language_id.identify_language(docs).where("lang_pred = 'und' and score = 0").count() == n
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_conversations_read_back(spark):
    # made-up turns with control strings, odd roles, nulls and a repeated row
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> \[INST] <s>"), (2, 1, None, None),
             (2, 0, "tool[TEXT]", "[/ROLE]x"), (3, 0, "assistant", "first"), (3, 0, "assistant", "first"), (4, 0, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(df).collect()}
    by_id = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        by_id[conv].append((turn, role or "", text or ""))
    for conv, rows in by_id.items():
        said = "".join(f"{r}\n{t}\n" for _, r, t in sorted(rows))
        loss = "".join(t for _, r, t in sorted(rows) if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv]["loss_sha256"], got[conv]["loss_chars"]) == (hashlib.sha256(loss.encode()).hexdigest(), len(loss))
    assert [got[c]["in_order"] for c in (1, 2, 3, 4)] == [True, False, False, False]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.05).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [math.nan] * 16, 0), (304, rows[0][1], None),
             (305, [None] + [1.0] * 15, 0), (306, [2 * x for x in rows[0][1]], 0),
             (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links, good = collections.Counter(), [r for r in rows if r[0] is not None and (r[0] <= 300 or r[0] == 306)]
    for a, b in itertools.combinations(good, 2):
        x, y = np.array(a[1]), np.array(b[1])
        if a[2] == b[2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.update((a[0], b[0]))
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(df).collect()}
    assert {v: r["n_links"] for v, r in got.items()} == {r[0]: links[r[0]] for r in rows}
    assert got[301]["kept"] and got[304]["component_id"] == 304


def test_embedding_groups_join_across_full_neighbour_lists(spark):
    """Two tight groups, all of whose vectors link, are one component."""
    rng = np.random.default_rng(5)
    centres = np.eye(16)[0] + np.outer([0.08, -0.08], np.eye(16)[1])
    rows = [(i, (centres[i % 2] + rng.normal(size=16) * 0.002).tolist(), 0) for i in range(24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.near_duplicates(df).collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(0, 23)}


def _pairs_and_groups():
    """Isolated pairs at cosine 0.98 to 0.99, a tight group, and a loose one in which not all vectors link."""
    rng = np.random.default_rng(11)

    def around(x, sine):
        x = x / np.linalg.norm(x, axis=1)[:, None]
        side = rng.normal(size=x.shape)
        side -= (side * x).sum(1)[:, None] * x
        return x * np.sqrt(1 - sine ** 2)[:, None] + side / np.linalg.norm(side, axis=1)[:, None] * sine[:, None]

    one = rng.normal(size=(1500, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    tight, loose = (np.repeat(rng.normal(size=(1, 32)), n, axis=0) for n in (1500, 1300))
    return np.concatenate([one, around(one, rng.uniform(0.142, 0.198, 1500)),
                           around(tight, rng.uniform(0, 0.12, 1500)), around(loose, rng.uniform(0, 0.25, 1300))])


def test_isolated_pairs_are_found_beside_large_groups(spark, monkeypatch):
    x = _pairs_and_groups()
    # As many hyperplanes as for a billion vectors.
    monkeypatch.setattr(embedding_dedup, "BUCKET", len(x) / 2 ** 26)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = np.array([r["n_links"] for r in embedding_dedup.near_duplicates(df).orderBy("vec_id").collect()])
    true = (x @ x.T >= 0.98).sum(1) - 1
    assert (got <= true).all()
    assert (got[:3000] == true[:3000]).mean() >= 0.98
    assert (got[3000:] == true[3000:]).mean() >= 0.98


def test_embedding_search_fails_if_links_stay_missing(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "recall", lambda *_: 0.5)
    df = spark.createDataFrame([(i, [1.0, i / 100], 0) for i in range(3)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError, match="50.0%"):
        embedding_dedup.near_duplicates(df)


def test_no_embeddings_give_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_dedup.near_duplicates(df).count() == 0
