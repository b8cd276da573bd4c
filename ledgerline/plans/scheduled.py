"""The scheduled refresh of a lasting warehouse: load, ledger and settlement in one run.

Each run continues where the last one stopped.  The tables and checkpoints stay in the warehouse
between runs, so running again without new rows changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import CHANGE_COUNTS, count_changes
from ledgerline.operators.quality import ConstraintViolation
from ledgerline.plans import ledger_jobs as LJ
from ledgerline.plans import loads as L
from ledgerline.plans import marts as M
from ledgerline.plans import restaurant_jobs as RJ
from ledgerline.plans import warehouse_jobs as WJ
from ledgerline.session import scratch_path
from ledgerline.sources import tables as TB
from ledgerline.sources.warehouse import Warehouse

FIRST_RUN = _dt.datetime(2026, 1, 1)
SECOND_RUN = _dt.datetime(2026, 7, 1)

# Reported name, stored table, key, and columns that may differ between equal rows.
TABLES = (
    ("couriers", WJ.DIM_COURIERS, ("courier_id",), ("id",)),
    ("deliveries", WJ.FCT_DELIVERIES, ("delivery_id",), ("id", L.VERSION)),
    ("courier_ledger", LJ.LEDGER_TABLE, M.LEDGER_KEYS, ()),
    ("restaurant_settlement", RJ.SETTLEMENT_TABLE, M.SETTLEMENT_KEYS, ()),
)


def landed_until(log: DataFrame, until: _dt.datetime) -> DataFrame:
    """A raw log as it was at a time: the rows up to the largest id landed before."""
    top = log.where(F.col("update_ts") < F.lit(until)).agg(F.max("id")).first()[0]
    return log.limit(0) if top is None else log.where(F.col("id") <= top)


def refresh(spark: SparkSession, root: str, warehouse_root: str, as_of: _dt.datetime,
            until: _dt.datetime | None = None) -> Warehouse:
    """Bring the warehouse up to date with the tables of ``root``.

    Loads new couriers, then new deliveries, replaces the monthly courier ledger from the stored
    facts, and merges the settlement of the restaurant versions active at ``as_of`` into the stored
    one.  With ``until``, only rows landed and orders placed before that time are seen.
    """
    couriers, deliveries = (TB.read_log(spark, root, t) for t in (TB.COURIER_LOG, TB.DELIVERY_LOG))
    times = TB.read_table(spark, root, TB.TIME_POINTS)
    if until is not None:
        couriers, deliveries = landed_until(couriers, until), landed_until(deliveries, until)
        times = times.where(F.col("ts") < F.lit(until))
    loader = WJ.WarehouseLoader(spark, root, warehouse_root, couriers, deliveries)
    loader.run_couriers()
    loader.run_deliveries()
    ledger = M.ledger_monthly(loader.facts(), loader.couriers()).select(*M.LEDGER_COLUMNS)
    _, broken = LJ.publish_ledger(spark, ledger, LJ.LEDGER_TABLE, loader.wh)
    if broken:
        raise ConstraintViolation(f"{broken} monthly ledger rows break constraints")
    settlement = M.restaurant_settlement(
        TB.read_table(spark, root, TB.RESTAURANT_VERSIONS), TB.read_table(spark, root, TB.ORDER_HEADS),
        TB.read_table(spark, root, TB.ORDER_LINES), times, as_of=as_of)
    # Days whose lines all lack a bonus payment have null sums, which this report keeps.
    RJ.publish_settlement(spark, settlement, loader.wh, check=False)
    return loader.wh


def table_changes(wh: Warehouse, before: dict, name: str, keys: tuple[str, ...], ignore: tuple[str, ...]) -> DataFrame:
    """Counts of what changed in a stored table since the manifest ``before``.

    Of a table stored in parts, only the parts that were written since are compared; the rows of the
    others are just counted.
    """
    now = wh.manifest()
    old, new = before["tables"].get(name), now["tables"][name]
    if not isinstance(new, dict) or old is None:
        after = wh.read(name, now)
        return count_changes(after.limit(0) if old is None else wh.read(name, before), after, keys, ignore)
    changed = {p for p in {*old["parts"], *new["parts"]} if old["parts"].get(p) != new["parts"].get(p)}
    same = wh.read_parts(name, sorted({*new["parts"]} - changed), now).count()
    counts = count_changes(wh.read_parts(name, sorted(changed), before), wh.read_parts(name, sorted(changed), now), keys, ignore)
    return counts.withColumns({c: F.col(c) + same for c in ("rows_before", "rows_after")})


def change_report(wh: Warehouse, before: dict) -> DataFrame:
    """Per table of the warehouse, what changed since the manifest ``before``."""
    return reduce(DataFrame.unionByName, [
        table_changes(wh, before, table, keys, ignore).select(F.lit(name).alias("table_name"), *CHANGE_COUNTS)
        for name, table, keys, ignore in TABLES])


def scheduled_warehouse_run(spark: SparkSession, root: str, first: _dt.datetime = FIRST_RUN,
                            second: _dt.datetime = SECOND_RUN) -> DataFrame:
    """Run the refresh as of two times on one warehouse; returns what the second run changed."""
    path = scratch_path(spark, "warehouse")
    before = refresh(spark, root, path, as_of=first, until=first).manifest()
    return change_report(refresh(spark, root, path, as_of=second), before)
