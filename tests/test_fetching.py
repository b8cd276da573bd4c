import datetime as dt
import json

import pytest

from ledgerline.plans import fetching
from ledgerline.plans.warehouse_jobs import RAW_DELIVERIES
from ledgerline.session import scratch_path
from ledgerline.sources.rest import array_texts
from ledgerline.sources.warehouse import Warehouse
from tests.helpers import log_df

AS_OF = dt.datetime(2026, 7, 1)


def _options(mode):
    return {"url": "http://api.invalid", "fetcher": "tests.fake_api:recent", "headers": json.dumps({"mode": mode})}


@pytest.fixture
def stored(spark):
    """A warehouse whose raw log holds two made-up records."""
    wh = Warehouse(spark, scratch_path(spark, "fetching"))
    wh.append(RAW_DELIVERIES, log_df(spark, [(4, "{}"), (7, "{}")]).selectExpr("*", "int(null) page_offset"), "stored")
    return wh


def test_records_since_last_week_are_appended(spark, stored):
    rows = fetching.fetch_recent_deliveries(spark, stored, AS_OF, _options("good")).orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(8, 128))
    assert [r["page_offset"] for r in rows] == [0] * 50 + [50] * 50 + [100] * 20
    assert {r["update_ts"] for r in rows} == {AS_OF}
    # The fake API gives back the start of the range that it was asked for.
    assert rows[5]["object_value"] == '{"delivery_id": "d005", "from": "2026-06-24 00:00:00", "sum": 12345678901234567.10}'
    again = fetching.fetch_recent_deliveries(spark, stored, AS_OF, _options("good"))
    assert again.count() == 120 and stored.read_log(RAW_DELIVERIES, fetching.FETCHED_SCHEMA).count() == 122


@pytest.mark.parametrize("mode", ["status", "object", "text"])
def test_a_bad_page_appends_nothing(spark, stored, mode):
    with pytest.raises(Exception, match="offset 50"):
        fetching.fetch_recent_deliveries(spark, stored, AS_OF, _options(mode))
    assert stored.read_log(RAW_DELIVERIES, fetching.FETCHED_SCHEMA).count() == 2


def test_array_elements_keep_their_text():
    assert array_texts(' [ {"a": 1.10} , [2,3],"],[" ]') == ['{"a": 1.10}', "[2,3]", '"],["']
    assert array_texts("[]") == []
    for bad in ("", "{}", "[1", "[1,]"):
        with pytest.raises(ValueError):
            array_texts(bad)
