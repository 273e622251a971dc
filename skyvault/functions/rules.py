"""Rounding, guarded ratios and first-match rule ladders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, n: int) -> Column:
    """Round half away from zero to ``n`` decimals, on the double's own value.

    Scales, rounds to a whole number and scales back, so 1.005 (stored just
    below 1.005) gives 1.0.
    """
    scale = float(10 ** n)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(num, den, positive_only: bool = True) -> Column:
    """num / den; NULL when den is 0, NULL or (by default) negative."""
    num, den = _col(num), _col(den)
    ok = den > 0 if positive_only else den != 0
    return F.when(ok, num.cast("double") / den.cast("double"))


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """CASE WHEN ladder: the first rule whose condition is true wins; NULL conditions fail."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d


def flag(cond: Column) -> Column:
    """1 when the condition is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


# Money is summed as exact decimals (values come from text with a few decimals), so totals do not
# depend on the order rows are added in; the result is a double again.
MONEY_DECIMAL = "decimal(38,9)"


def money_sum(c) -> Column:
    return F.sum(_col(c).cast(MONEY_DECIMAL)).cast("double")


def money_avg(c) -> Column:
    return F.avg(_col(c).cast(MONEY_DECIMAL)).cast("double")
