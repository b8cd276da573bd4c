import datetime as dt

import pytest

from ledgerline.plans import forecast as FC

START = dt.datetime(2026, 6, 1)
HOUR = dt.timedelta(hours=1)


def _facts(spark, hours):
    """One fact for each hour counted from the start, half past."""
    return spark.createDataFrame([(START + h * HOUR + HOUR / 2,) for h in hours], "order_ts timestamp_ntz")


def _forecast(spark, hours):
    rows = FC.demand_forecast(_facts(spark, hours), START).orderBy("hour_start").collect()
    assert [r["hour_start"] for r in rows] == [START + i * HOUR for i in range(168)]
    return [r["forecast"] for r in rows], [r["actual"] for r in rows]


def test_steady_hours_are_averaged_and_a_new_level_is_followed(spark):
    steady = [-168 * w + 5 for w in range(1, 13) for _ in range(4 + (-1) ** w)]
    forecast, actual = _forecast(spark, steady + [5, 5, 200])
    assert 3 <= forecast[5] <= 5 and sum(forecast) == forecast[5]
    assert actual[5] == 2 and sum(actual) == 2
    growing = [-168 * w + 7 for w in range(1, 13) for _ in range(3 * (13 - w))]
    assert _forecast(spark, growing)[0][7] == 36


def test_a_burst_does_not_last(spark):
    steady = [-168 * w + 9 for w in range(1, 13) for _ in range(4)]
    assert _forecast(spark, steady + [9 - 168] * 300)[0][9] == 4


def test_later_orders_do_not_change_the_forecast(spark):
    past = [-1, -1, -168, -169, -400]
    assert _forecast(spark, past)[0] == _forecast(spark, past + [0, 0, 3, 167, 168])[0]


def test_no_history_gives_zero(spark):
    assert _forecast(spark, [4])[0] == [0] * 168
    assert _forecast(spark, [4])[1] == [0] * 4 + [1] + [0] * 163


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_better_than_repeating_the_week_before(spark, data_dir, size):
    facts = FC.L.delivery_facts(spark, f"{data_dir}/{size}")
    before = FC.hourly_counts(facts, START).where("week = -1").toPandas().set_index("slot")["n"]
    rows = FC.demand_forecast(facts, START).orderBy("hour_start").collect()
    plain = sum((before.get(i, 0) - r["actual"]) ** 2 for i, r in enumerate(rows))
    assert sum((r["forecast"] - r["actual"]) ** 2 for r in rows) <= plain
