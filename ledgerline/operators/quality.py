"""Table constraint checks run before a write.

Row rules (NOT NULL, CHECK) are evaluated in one projection and exploded into a
violations table; UNIQUE is one ``groupBy(key).count()``.  Both are a single pass
with partial aggregation, so the check costs about one scan of the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Constraints:
    keys: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    unique: bool = True
    checks: dict[str, str] = field(default_factory=dict)  # rule name -> SQL predicate that must hold


def _row_rules(c: Constraints) -> list[tuple[str, Column]]:
    """(rule, broken?) pairs; a NULL never breaks a value check."""
    rules = [(f"not_null:{col}", F.col(col).isNull()) for col in c.not_null]
    rules += [(f"positive:{col}", F.coalesce(F.col(col) <= 0, F.lit(False))) for col in c.positive]
    rules += [(f"non_negative:{col}", F.coalesce(F.col(col) < 0, F.lit(False)))
              for col in c.non_negative]
    rules += [(name, F.coalesce(~F.expr(pred), F.lit(False))) for name, pred in c.checks.items()]
    return rules


def violations(df: DataFrame, c: Constraints) -> DataFrame:
    """``rule, <keys>``: one row per broken rule and key (distinct)."""
    keys = list(c.keys)
    rules = _row_rules(c)
    parts = []
    if rules:
        broken = F.filter(F.array(*[F.when(b, F.lit(name)) for name, b in rules]),
                          lambda x: x.isNotNull())
        parts.append(df.select(F.explode(broken).alias("rule"), *keys))
    if c.unique:
        dup = (df.groupBy(*keys).count().where(F.col("count") > 1)
               .select(F.lit("unique").alias("rule"), *keys))
        parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def violating_row_count(df: DataFrame, c: Constraints) -> int:
    """Rows that break at least one constraint (every row of a repeated key counts)."""
    keys = list(c.keys)
    any_broken = F.lit(False)
    for _, b in _row_rules(c):
        any_broken = any_broken | b
    src = df
    if c.unique:
        # a window partitioned by the key: one shuffle, NULL keys grouped together
        src = df.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        any_broken = any_broken | (F.col("__n") > 1)
    return int(src.agg(F.count_if(any_broken)).first()[0])


class ConstraintViolation(RuntimeError):
    """A load or mart refresh would break table constraints; nothing was written."""
