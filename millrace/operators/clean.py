"""Cleaning operators: duplicates, imputation, missing rows, scaling and outliers.

Order-dependent operators take an explicit order column (a source row
number), never the physical order of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numeric import float_columns, is_missing, nan_to_null
from millrace.operators.profile import iqr_fences
from millrace.operators.quantiles import column_stats, exact_quantiles

# Rows per bucket of the order column for whole-table fills.
FILL_BUCKET_ROWS = 1 << 20


def _compared(df: DataFrame, order: str) -> list[Column]:
    """Every column but ``order``, NaN read as NULL, for comparing whole rows."""
    floats = float_columns(df.schema)
    return [(nan_to_null(F.col(c)) if c in floats else F.col(c)).alias(c) for c in df.columns if c != order]


def drop_duplicates(df: DataFrame, order: str = "row_no") -> DataFrame:
    """Keep, of every set of rows equal in all columns but ``order``, the one with the smallest ``order``.

    NULL equals NULL and NaN counts as NULL. The kept row's values are
    returned unchanged. The smallest ``order`` of each set is found with
    partial aggregation on every executor, so a set of copies holding a large
    share of the table is combined before the shuffle; ``order`` is unique, so
    the join that fetches the rows is evenly spread.
    """
    return df.join(_first_rows(df, order), order, "left_semi")


def _first_rows(df: DataFrame, order: str) -> DataFrame:
    return df.groupBy(*_compared(df, order)).agg(F.min(order).alias(order)).select(order)


def flag_duplicates(df: DataFrame, order: str = "row_no") -> DataFrame:
    """``order`` and ``is_duplicate``: whether an equal row with a smaller ``order`` exists.

    The first row of each set is found by a grouped minimum; flags come from
    a join on the unique ``order`` column, which is evenly spread whatever
    the size of a set of copies.
    """
    firsts = _first_rows(df, order).withColumn("_first", F.lit(True))
    return (
        df.select(order)
        .join(firsts, order, "left")
        .select(order, F.col("_first").isNull().alias("is_duplicate"))
    )


def fill_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Missing values (NULL, NaN) of ``column`` become ``value``."""
    return df.withColumn(column, F.coalesce(nan_to_null(F.col(column)), F.lit(value)))


def fill_mean(df: DataFrame, column: str) -> DataFrame:
    """Missing values become the mean of the present ones (NaN never part of the mean)."""
    mean = column_stats(df, [column])[column].mean
    if mean is None:
        return df.withColumn(column, nan_to_null(F.col(column)))
    return fill_constant(df, column, float(mean))


def fill_median(df: DataFrame, column: str) -> DataFrame:
    """Missing values become the exact median of the present ones."""
    median = exact_quantiles(df, [column], [0.5])[column][0]
    if median is None:
        return df.withColumn(column, nan_to_null(F.col(column)))
    return fill_constant(df, column, float(median))


def _fill_by_order(df: DataFrame, column: str, order: str, forward: bool, bucket_rows: int) -> DataFrame:
    """Carry the nearest present value along ``order`` into missing values.

    Rows are cut into buckets of ``bucket_rows`` consecutive order values;
    each bucket fills itself with a window partitioned by bucket, and a
    missing run at a bucket's start takes the edge value of the nearest
    earlier bucket (later, when filling backward). Those edges form a table
    of one row per bucket, the only part ordered as a whole.
    """
    value = nan_to_null(F.col(column))
    bucket = F.floor(F.col(order) / F.lit(bucket_rows)).cast("long")
    base = df.withColumn("_b", bucket).withColumn("_v", value)
    direction = F.col(order).asc() if forward else F.col(order).desc()
    within = Window.partitionBy("_b").orderBy(direction).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local", F.last("_v", ignorenulls=True).over(within))

    edge = F.max_by("_v", order) if forward else F.min_by("_v", order)
    edges = base.where(F.col("_v").isNotNull()).groupBy("_b").agg(edge.alias("_edge"))
    buckets = base.select("_b").distinct().join(edges, "_b", "left")
    ordered = F.col("_b").asc() if forward else F.col("_b").desc()
    earlier = Window.orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_b", F.last("_edge", ignorenulls=True).over(earlier).alias("_carry"))

    return (
        local.join(carry, "_b", "left")
        .withColumn(column, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_b", "_v", "_local", "_carry")
        .select(*df.columns)
    )


def fill_forward(df: DataFrame, column: str, order: str = "row_no",
                 bucket_rows: int = FILL_BUCKET_ROWS) -> DataFrame:
    """Missing values take the previous present value in ``order``; leading gaps stay NULL."""
    return _fill_by_order(df, column, order, True, bucket_rows)


def fill_backward(df: DataFrame, column: str, order: str = "row_no",
                  bucket_rows: int = FILL_BUCKET_ROWS) -> DataFrame:
    """Missing values take the next present value in ``order``; trailing gaps stay NULL."""
    return _fill_by_order(df, column, order, False, bucket_rows)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    floats = float_columns(df.schema)
    keep = F.lit(True)
    for c in df.columns:
        keep = keep & ~is_missing(F.col(c), c in floats)
    return df.where(keep)


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL or NaN."""
    floats = float_columns(df.schema)
    return df.where(is_missing(F.col(column), column in floats))


def standardize(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus each of ``columns`` as (x - mean) / population deviation.

    Missing values give NULL; a column whose present values are all equal gives 0.
    """
    stats = column_stats(df, columns)
    out = [F.col(c) for c in keep]
    for c in columns:
        s = stats[c]
        v = nan_to_null(F.col(c).cast("double"))
        if s.count == 0:
            out.append(F.lit(None).cast("double").alias(c))
        elif not s.std_pop:
            out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((v - F.lit(s.mean)) / F.lit(s.std_pop)).alias(c))
    return df.select(*out)


def outside_fences(columns: list[str], fences: dict[str, tuple]) -> Column:
    """True when any present value lies strictly outside its column's fences."""
    hit = F.lit(False)
    for c in columns:
        _, _, lo, hi = fences[c]
        if lo is None:
            continue
        v = nan_to_null(F.col(c).cast("double"))
        hit = hit | F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    return hit


def iqr_outlier_filter(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Rows with no value strictly outside Q1 - k IQR .. Q3 + k IQR of its column.

    All fences are computed once, before filtering; values on a fence and
    missing values stay.
    """
    fences = iqr_fences(df, columns, k)
    return df.where(~outside_fences(columns, fences))
