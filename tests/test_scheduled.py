from pyspark.sql import functions as F

from ledgerline.operators.changes import CHANGE_COUNTS, count_changes
from ledgerline.plans import ledger_jobs as LJ
from ledgerline.plans import loads as L
from ledgerline.plans import restaurant_jobs as RJ
from ledgerline.plans import scheduled as SC
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.session import scratch_path


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_changes_are_counted_by_key(spark):
    schema = "k int, id int, a int, b int"
    before = spark.createDataFrame([(1, 1, 5, None), (2, 2, 5, None), (3, 3, 5, 6), (4, 4, None, None)], schema)
    after = spark.createDataFrame([(1, 9, 5, None), (2, 2, None, 5), (5, 5, 0, 0), (4, 4, None, None)], schema)
    assert count_changes(before, after, ["k"], ["id"]).first().asDict() == dict(zip(CHANGE_COUNTS, (4, 1, 1, 1, 4)))


def test_a_second_run_adds_what_is_new_and_a_third_changes_nothing(spark, small_root):
    path = scratch_path(spark, "scheduled")
    start = SC.refresh(spark, small_root, path, SC.FIRST_RUN, SC.FIRST_RUN).manifest()
    wh = SC.refresh(spark, small_root, path, SC.SECOND_RUN)
    changes = {r["table_name"]: r for r in SC.change_report(wh, start).collect()}
    for name, table, keys, ignore in SC.TABLES:
        old, new = wh.read(table, start), wh.read(table)
        columns = [c for c in new.columns if c not in ignore and c not in keys]
        old, new = ({tuple(r[k] for k in keys): tuple(r[c] for c in columns) for r in df.collect()} for df in (old, new))
        assert tuple(changes[name])[1:] == (len(old), len(new.keys() - old.keys()), sum(new[k] != old[k] for k in new.keys() & old.keys()),
                                            len(old.keys() - new.keys()), len(new)), name
    assert changes["deliveries"]["inserted"] and not changes["restaurant_settlement"]["deleted"]

    fields = L.FACT_SCHEMA.fieldNames()
    assert _rows(wh.read(WJ.FCT_DELIVERIES), *fields) == _rows(L.delivery_facts(spark, small_root), *fields)
    ledger = wh.read(LJ.LEDGER_TABLE)
    assert _rows(ledger, "*") == _rows(LJ.monthly_ledger(spark, small_root), *ledger.columns)
    # Days of versions that have expired since the first run stay.
    expired = wh.read(RJ.SETTLEMENT_TABLE).join(RJ.settlement(spark, small_root), ["restaurant_id", "settlement_date"], "left_anti")
    assert expired.where(F.col("settlement_date") >= SC.FIRST_RUN).isEmpty()

    done = wh.manifest()
    again = SC.change_report(SC.refresh(spark, small_root, path, SC.SECOND_RUN), done).collect()
    assert all(r["inserted"] == r["updated"] == r["deleted"] == 0 and r["rows_before"] == r["rows_after"] for r in again)
