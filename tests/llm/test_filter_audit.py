import re
from collections import Counter
from itertools import permutations

from ledgerline.llm import filter_audit as A


def _fails(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, failed in [
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
        ("E", text in seen)] if failed)


# Texts made up for these tests: empty, blank, alike at the start, repeated, and each filter's borders.
LONG = " ".join(f"word{i}" for i in range(200))
TEXTS = [None, "", " \n ", "Ab", "A" * 3 + "b" * 97, "A" * 4 + "b" * 96, "a # b", "a b", "same", "same", LONG, LONG + "x",
         LONG, LONG[:-1], "w " * 500, "x" * 300, "é" * 40 + "AA", LONG, *["copy of one text"] * 60, *[LONG + str(i) for i in range(60)]]


def _expected(texts):
    seen, out = set(), {}
    for i, text in enumerate(t or "" for t in texts):
        out[i] = _fails(text, seen)
        seen.add(text)
    return out


def _rows(spark, texts):
    """Ids rise while rows come last first, spread over partitions."""
    rows = [(i, ["en", "de", None][i % 3], t, "extra", True) for i, t in enumerate(texts)][::-1]
    return spark.createDataFrame(rows, "doc_id long, part string, text string, key string, open boolean").repartition(7)


def test_failures_equal_a_plain_check(spark):
    got = {r["doc_id"]: r["fails"] for r in A.failures(_rows(spark, TEXTS)).collect()}
    assert got == _expected(TEXTS)


def test_crowded_prefixes_and_copies_are_split(spark, monkeypatch):
    monkeypatch.setattr(A, "TASK_BYTES", 256)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r["doc_id"]: r["fails"] for r in A.failures(_rows(spark, TEXTS)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _expected(TEXTS)


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "", "t"), (None, "", "t"), (4, "", "t"), (4, "", "t"), (None, "", "u")],
                                 "doc_id long, part string, text string")
    got = Counter((r["doc_id"], r["fails"]) for r in A.failures(rows).collect())
    assert got == {(4, "A"): 1, (4, "AE"): 1, (None, "AE"): 2, (None, "A"): 1}
    assert A.failures(rows.limit(0)).count() == 0


def test_orders_equal_filters_that_run_one_after_the_other(spark):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 70, 2)] + [(3, None, None)],
                                   "doc_id long, quality int, toxic int")
    marks = {r["doc_id"]: r for r in labels.collect()}
    docs = _rows(spark, TEXTS)
    part = {r["doc_id"]: r["part"] or "" for r in docs.collect()}
    fails = _expected(TEXTS)
    expected, shapley = {}, Counter()
    for name in set(part.values()):
        for order in map("".join, permutations("ABCDE")):
            left = [i for i in part if part[i] == name]
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                redundant = sum(f in fails[i] for i in part if part[i] == name) - len(gone)
                left = [i for i in left if f not in fails[i]]
                expected[name, order, step] = (
                    len(left), len(gone), redundant, sum(fails[i] == f for i in part if part[i] == name),
                    sum(i in marks and marks[i]["quality"] == 1 for i in gone), sum(i in marks and marks[i]["toxic"] == 1 for i in gone))
                shapley[name, f] += len(gone)
    rows = A.audit_orders(A.failures(docs), labels).collect()
    assert len(rows) == len(expected)
    for r in rows:
        key = r["part"], r["filter_order"], r["step"]
        assert tuple(r)[3:] == expected[key] + (shapley[key[0], key[1][key[2] - 1]],)
