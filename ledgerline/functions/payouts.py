"""Courier payout rules: rating tiers, minimums, fees and rewards, in exact decimals.

Tier bounds are compared on integers, never on a floating mean: with ``S`` the
sum of ratings and ``n`` the order count, ``r < 4`` is ``S < 4n``, ``r < 4.5`` is
``2S < 9n`` and ``r < 4.9`` is ``10S < 49n``.  Every money literal is a
``Decimal`` so no expression turns into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 5)
RATE_AVG = T.DecimalType(2, 1)

# Rating tiers of the written payout rules: (tier percent, share of the order
# value, per-order minimum), from the lowest tier to the highest.
TIERS = (
    (5, Decimal("0.05"), Decimal("100")),
    (7, Decimal("0.07"), Decimal("150")),
    (8, Decimal("0.08"), Decimal("175")),
    (10, Decimal("0.10"), Decimal("200")),
)
# The minimum the scheduled job applies once to a courier's whole payout.
SINGLE_MINIMUM = Decimal("100")
PROCESSING_FEE = Decimal("0.25")
TIP_PAYOUT = Decimal("0.95")


def lit_dec(v: Decimal) -> Column:
    digits = len(v.as_tuple().digits)
    scale = max(0, -v.as_tuple().exponent)
    return F.lit(v).cast(T.DecimalType(max(digits, scale + 1), scale))


def tier_index(rate_sum: Column, n: Column) -> Column:
    """0..3 for the four tiers of the written rules (the top tier includes 4.9)."""
    return (F.when(rate_sum < n * 4, F.lit(0))
            .when(rate_sum * 2 < n * 9, F.lit(1))
            .when(rate_sum * 10 < n * 49, F.lit(2))
            .otherwise(F.lit(3)))


def tier_percent(rate_sum: Column, n: Column) -> Column:
    idx = tier_index(rate_sum, n)
    out = F.lit(None).cast("int")
    for i, (pct, _, _) in enumerate(TIERS):
        out = F.when(idx == i, F.lit(pct)).otherwise(out)
    return out


def per_order_payout(order_sum: Column, tier: int) -> Column:
    """max(order value x share, minimum) for one tier."""
    _, share, minimum = TIERS[tier]
    return F.greatest(order_sum * lit_dec(share), lit_dec(minimum))


def lifetime_share_payout(total: Column, rate_sum: Column, n: Column) -> Column:
    """The scheduled job's tier payout on a total: NULL when the mean is exactly 4.9."""
    return (F.when(rate_sum < n * 4, total * lit_dec(TIERS[0][1]))
            .when(rate_sum * 2 < n * 9, total * lit_dec(TIERS[1][1]))
            .when(rate_sum * 10 < n * 49, total * lit_dec(TIERS[2][1]))
            .when(rate_sum * 10 > n * 49, total * lit_dec(TIERS[3][1])))


def payout_floor(p: Column) -> Column:
    """Raise a payout below the minimum to the minimum; NULL stays NULL."""
    return F.when(p < lit_dec(SINGLE_MINIMUM), lit_dec(SINGLE_MINIMUM)).otherwise(p)


def rounded_rate_avg(rate_sum: Column, n: Column) -> Column:
    """Mean rating rounded half up to one decimal, computed on integers."""
    num, den = rate_sum * 20 + n, n * 2
    # what is left is a multiple of the divisor, so the decimal division is exact
    tenths = (num - num % den).cast(T.DecimalType(20, 0)) / den.cast(T.DecimalType(20, 0))
    return (tenths.cast(T.DecimalType(20, 0)) / F.lit(10)).cast(RATE_AVG)


def money(c: Column) -> Column:
    return c.cast(MONEY)
