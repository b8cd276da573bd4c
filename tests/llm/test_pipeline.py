import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import common, repeated_text
from ledgerline.session import scratch_path


def _folder(spark, docs, labels):
    root = scratch_path(spark, "pipeline-test")
    docs.write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(odd_texts):
    """Odd texts with the other columns of documents, some null, and extra ones with names used within the stages."""
    return odd_texts.select("doc_id", "text", F.when(F.col("doc_id") % 3 > 0, F.lit("en")).alias("lang"),
                            F.when(F.col("doc_id") % 4 > 0, F.lit("web")).alias("source"), F.length("text").cast("long").alias("n_chars"),
                            F.lit("x").alias("row"), F.lit(7).alias("place"), F.lit(0.5).alias("score"))


@pytest.fixture(scope="module")
def labels(docs):
    """Labels made up for this test: few, and some null."""
    return docs.select("doc_id", F.lit(1).alias("quality"), F.when(F.col("doc_id") > 3, F.lit(0)).alias("toxic"))


def test_all_stages_on_odd_texts(spark, docs, labels):
    root = _folder(spark, docs, labels)
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    # One of each group of copies is left; nothing is toxic or poor.
    same = {0: 0, 1: 0, 2: 0, 5: 5, 6: 5}
    assert packed == {same.get(r["doc_id"], r["doc_id"]) for r in docs.collect()}


def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, labels):
    root = _folder(spark, docs.limit(0), labels.limit(0))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).dtypes == docs.dtypes
    assert corpus_pipeline.run(spark, root).count() == 0


def test_filters_handle_few_texts_at_a_time(spark):
    """A Python worker's memory then depends on the texts, not on how many of them arrive together."""
    docs = spark.range(0, 3001, 1, 1).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    kept = common.keep_rows(docs, ["text"], lambda batch: np.full(batch.num_rows, batch.num_rows <= 1000))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(3001))


def test_cutting_repeats_needs_one_python_worker_a_task(docs):
    """Workers stay after a task, so two steps in Python one after the other would keep twice as many."""
    plan = repeated_text.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Join")[0].count("MapInArrow") == 1


def test_characters_parted_by_a_cut_go_whole(spark):
    """The second text, made up for this test, shares all but the last byte of the first one's last character."""
    shared = "".join(chr(0x4e00 + 37 * i) for i in range(60))
    docs = spark.createDataFrame([(1, shared + "\u00e9"), (2, shared + "\u00e8")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in repeated_text.without_repeats(docs).collect()} == {1: shared + "\u00e9", 2: ""}
