"""Refreshing both marts of a lasting warehouse."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ledger_jobs as LJ
from ledgerline.plans import marts as M
from ledgerline.sources.warehouse import Warehouse


@pytest.fixture
def marts(spark, small_root, monkeypatch):
    """Both marts without the rows that break constraints."""
    ledger, settle = LJ.lifetime_ledger, M.restaurant_settlement
    monkeypatch.setattr(M, "restaurant_settlement", lambda *a, **k: settle(*a, **k).dropna())
    monkeypatch.setattr(LJ, "lifetime_ledger", lambda *a: ledger(*a).dropna())


def test_stored_settlements_stay_and_a_broken_ledger_stops_both(spark, small_root, tmp_path, marts, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    first = {r["mart"]: r for r in LJ.refresh_marts(spark, small_root, wh).collect()}
    assert all(r["written"] and r["violations"] == 0 and r["row_count"] for r in first.values())

    key = M.SETTLEMENT_KEYS[0]
    stored = wh.read(LJ.SETTLEMENT_TABLE)
    n = stored.count()
    expired = stored.limit(1).withColumn(key, (F.lit(-1)).cast(stored.schema[key].dataType))
    wh.commit({LJ.SETTLEMENT_TABLE: stored.union(expired)})
    LJ.refresh_marts(spark, small_root, wh)
    after = wh.read(LJ.SETTLEMENT_TABLE)
    assert after.count() == n + 1 and after.where(F.col(key) == -1).count() == 1

    clean = LJ.lifetime_ledger
    monkeypatch.setattr(LJ, "lifetime_ledger", lambda *a: clean(*a).withColumn("courier_name", F.lit(None).cast("string")))
    wh.commit({LJ.SETTLEMENT_TABLE: after.limit(0)})
    refused = LJ.refresh_marts(spark, small_root, wh).collect()
    assert not any(r["written"] for r in refused) and wh.read(LJ.SETTLEMENT_TABLE).count() == 0
