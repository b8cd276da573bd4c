"""Small builders for hand-made raw rows."""

from __future__ import annotations

import datetime as dt

from ledgerline.streaming.refresh import LOG_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def log_df(spark, rows):
    """rows: (id, object_value[, update_ts]) -> a raw log DataFrame."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else T0 + dt.timedelta(minutes=r[0])) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def courier_json(cid, name):
    return '{"_id": "%s", "name": "%s"}' % (cid, name)


def delivery_json(did, cid, sum_="100.00", rate=5, tip="0", order_ts="2025-03-01 10:00:00",
                  delivery_ts="2025-03-01 10:30:00", order_id=None):
    return ('{"order_id": "%s", "order_ts": "%s", "delivery_id": "%s", "courier_id": "%s", '
            '"address": "Main St, 1", "delivery_ts": "%s", "rate": %s, "sum": %s, "tip_sum": %s}'
            % (order_id or "o" + did, order_ts, did, cid, delivery_ts, rate, sum_, tip))
