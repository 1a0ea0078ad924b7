"""Numeric helpers: missing values and exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, are unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: Column, is_float: bool) -> Column:
    """NULL, or NaN for floating columns."""
    return (c.isNull() | F.isnan(c)) if is_float else c.isNull()


def float_columns(schema: StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}


def nan_as_null(df, columns: list[str] | None = None):
    """Replace NaN by NULL in the floating columns of ``df`` (all of them by default)."""
    floats = float_columns(df.schema)
    targets = [c for c in (columns or df.columns) if c in floats]
    if not targets:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in targets})


def round_ratio_half_away(numerator: Column, denominator: Column, scale: int) -> Column:
    """round(numerator / denominator, scale) for integer inputs, half away from zero.

    Works in exact integer arithmetic: with m = 10^scale,
    sign(n / d) * floor((2 m |n| + |d|) / (2 |d|)) / m; NULL for d = 0.
    Returns the scaled integer (the result times 10^scale) as a long.
    """
    m = 10 ** scale
    n = numerator.cast("long")
    d = denominator.cast("long")
    size = F.nullif(F.abs(d), F.lit(0).cast("long"))
    mag = F.call_function("div", F.abs(n) * (2 * m) + size, size * 2)
    return F.when((n < 0) == (d < 0), mag).otherwise(-mag)


def share_percent(part: Column, whole: Column) -> Column:
    """round(part / whole, 3) * 100 as decimal(24,3), for integers; NULL when ``whole`` is 0."""
    thousandths = round_ratio_half_away(part, whole, 3)
    return (thousandths.cast("decimal(24,0)") * F.lit(Decimal("0.1"))).cast("decimal(24,3)")


def round_scaled_half_away(scaled: Column, drop_digits: int) -> Column:
    """Round a scaled long (value * 10^k) to drop ``drop_digits`` digits, half away from zero."""
    m = 10 ** drop_digits
    top = F.abs(scaled) + F.lit(m // 2)
    mag = F.call_function("div", top, F.lit(m))
    return F.signum(scaled).cast("long") * mag
