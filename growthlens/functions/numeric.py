"""Numeric helpers: null-safe ratios and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for money sums: 20 integer digits, 8 places.  Every
# input in the exports has at most a few decimal places, so converting a
# double to it is exact, and sums do not depend on row order.
EXACT = "decimal(28,8)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def zero_if_null(col: Column | str) -> Column:
    """Null becomes 0."""
    return F.coalesce(_c(col), F.lit(0))


def round_half_away_int(col: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as an int (6.99 -> 7, -2.5 -> -3)."""
    return F.round(_c(col).cast("decimal(38,6)"), 0).cast("int")


def exact(col: Column | str) -> Column:
    """A double as an exact decimal, for order-independent sums."""
    return _c(col).cast(EXACT)


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1) -> Column:
    """``scale * num / den`` as a double; null when either side is null or ``den`` is 0.

    Both sides become doubles first: a quotient of decimals would keep only
    a few places, which is too coarse for very small shares.
    """
    return F.try_divide(_c(num).cast("double") * F.lit(float(scale)), _c(den).cast("double"))


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """Exact decimal quotient with 10 places; null for a null or zero denominator."""
    n = _c(num).cast(EXACT)
    d = _c(den).cast(EXACT)
    return F.when(d != 0, F.try_divide(n, d))


def round_money(col: Column | str, places: int = 2) -> Column:
    """Round an exact value half away from zero and return a double."""
    return F.round(_c(col).cast("decimal(38,10)"), places).cast("double")
