import datetime as dt
import random

from ledgerline.plans import fetch_gaps as FG

START = dt.datetime(2025, 1, 1)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def test_gaps_equal_the_hours_that_no_range_covers(spark):
    rng = random.Random(6)
    for n in (0, 1, 6, 25):
        ranges = [(a, a + rng.randint(-2, 30)) for a in (rng.randint(-40, 240) for _ in range(n))]
        covered = {h for a, b in ranges for h in range(a, b)}
        open_hours = [h for h in range(200) if h not in covered]
        expect = [(_at(h), _at(next(e for e in range(h, 201) if e == 200 or e in covered))) for h in open_hours if h - 1 not in open_hours]
        rows = spark.createDataFrame([(_at(a), _at(b)) for a, b in ranges], "since timestamp_ntz, until timestamp_ntz")
        assert sorted(tuple(r) for r in FG.uncovered(rows, START, _at(200)).collect()) == expect
