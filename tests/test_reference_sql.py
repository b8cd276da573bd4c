"""The restaurant-side and checkpoint jobs against their reference SQL, run in DuckDB."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import fetch_gaps as FG
from ledgerline.plans import restaurant_jobs as RJ
from ledgerline.plans import warehouse_jobs as WJ

CASES = [
    (RJ.restaurant_settlement, RJ.RESTAURANT_SETTLEMENT_SQL),
    (RJ.restaurant_monthly_settlement, RJ.RESTAURANT_MONTHLY_SETTLEMENT_SQL),
    (RJ.restaurant_cancellation_rate, RJ.RESTAURANT_CANCELLATION_RATE_SQL),
    (RJ.expired_version_orders, RJ.EXPIRED_VERSION_ORDERS_SQL),
    (RJ.settlement_reconciliation, RJ.SETTLEMENT_RECONCILIATION_SQL),
    (RJ.orders_without_lines, RJ.ORDERS_WITHOUT_LINES_SQL),
    (RJ.duplicate_order_lines, RJ.DUPLICATE_ORDER_LINES_SQL),
    (RJ.product_monthly_revenue, RJ.PRODUCT_MONTHLY_REVENUE_SQL),
    (RJ.products_bought_together, RJ.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (FG.delivery_fetch_gaps, FG.DELIVERY_FETCH_GAPS_SQL),
    (RJ.restaurant_as_of, RJ.RESTAURANT_AS_OF_SQL),
    (RJ.order_version_check, RJ.ORDER_VERSION_CHECK_SQL),
    (WJ.resume_from_checkpoint, WJ.RESUME_FROM_CHECKPOINT_SQL),
]

TABLES = ["courier_log", "delivery_log", "api_pages", "restaurant_versions", "order_heads",
          "order_lines", "time_points", "workflow_settings"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.00001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root_and_db(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, root_and_db, job, sql):
    root, con = root_and_db
    df = job(spark, root)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expect = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert names == df.columns
    assert got == expect
