"""Table profiling: shape, missing values, distinct counts, summaries, box plots.

Counts are one aggregate over the table whose single result row is turned
into one row per column with ``inline`` inside Spark. Summaries that need
exact quantiles use ``exact_quantiles``; their few result rows (one per
column) are built from its bounded output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType)

from millrace.functions.numeric import float_columns, is_missing, nan_to_null
from millrace.operators.quantiles import column_stats, exact_quantiles


def _per_column(wide: DataFrame, fields: list[tuple[str, list]]) -> DataFrame:
    """Turn one wide row into one row per entry of ``fields`` (name, [(alias, column), ...])."""
    rows = [F.struct(*[col.alias(alias) for alias, col in parts]) for _, parts in fields]
    return wide.select(F.inline(F.array(*rows)))


def profile_shape(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, SQL type, non-missing count; plus table row and column counts."""
    floats = float_columns(df.schema)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(~is_missing(F.col(f.name), f.name in floats)).alias(f"_nn{i}"))
    wide = df.agg(*aggs)
    n_cols = len(df.columns)
    fields = []
    for i, f in enumerate(df.schema.fields):
        fields.append((f.name, [
            ("column_name", F.lit(f.name)),
            ("position", F.lit(i + 1).cast("int")),
            ("data_type", F.lit(f.dataType.simpleString())),
            ("non_null", F.col(f"_nn{i}").cast("long")),
            ("row_count", F.col("_rows").cast("long")),
            ("column_count", F.lit(n_cols).cast("int")),
        ]))
    return _per_column(wide, fields)


def profile_null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is NULL (or NaN for floating columns)."""
    floats = float_columns(df.schema)
    wide = df.agg(*[
        F.count_if(is_missing(F.col(c), c in floats)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ])
    return _per_column(wide, [
        (c, [("column_name", F.lit(c)), ("null_count", F.col(f"_m{i}").cast("long"))])
        for i, c in enumerate(df.columns)
    ])


def count_unique(df: DataFrame) -> DataFrame:
    """Per column: distinct present values, plus one when any value is missing.

    NULL and NaN together count as a single missing value; doubles compare by
    value. Every row gives one (column, value) pair per column, and each task
    keeps only its distinct ones. Values are compared as text that is exact for
    every type.
    """
    floats = float_columns(df.schema)
    # Adding zero turns minus zero into zero.
    value = lambda c: nan_to_null(F.col(c) + F.lit(0.0)) if c in floats else F.col(c)
    pairs = df.select(F.posexplode(F.array(*(value(c).cast("string") for c in df.columns))).alias("column", "value")).distinct()
    counts = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
    names = F.array(*map(F.lit, df.columns))
    empty = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("column"))
    return empty.join(counts, "column", "left").select(
        F.get(names, F.col("column")).alias("column_name"), F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"))


DESCRIBE_SCHEMA = StructType([
    StructField("column_name", StringType()), StructField("count", LongType()),
    StructField("mean", DoubleType()), StructField("std", DoubleType()),
    StructField("min", DoubleType()), StructField("q25", DoubleType()),
    StructField("q50", DoubleType()), StructField("q75", DoubleType()),
    StructField("max", DoubleType()),
])


def profile_describe(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column's present values."""
    stats = column_stats(df, columns)
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75], stats=stats)
    rows = []
    for c in columns:
        s = stats[c]
        rows.append((c, int(s.count), s.mean, s.std_samp if s.count >= 2 else None,
                     s.minimum, *qs[c], s.maximum))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


QUANTILES_SCHEMA = StructType([
    StructField("column_name", StringType()), StructField("q1", DoubleType()),
    StructField("median", DoubleType()), StructField("q3", DoubleType()),
    StructField("iqr", DoubleType()),
])


def quantiles_iqr(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact first quartile, median, third quartile and interquartile range per column."""
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q1, med, q3 = qs[c]
        rows.append((c, q1, med, q3, None if q1 is None else q3 - q1))
    return spark.createDataFrame(rows, QUANTILES_SCHEMA)


def iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> dict[str, tuple]:
    """Per column (q1, q3, lower fence, upper fence); all None when the column has no value."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = qs[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            out[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def boxplot_stats(spark: SparkSession, df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count per column, the numbers behind a box plot.

    Whiskers are the most extreme present values on or inside the fences;
    outliers are values strictly outside them.
    """
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        q1, _, q3 = qs[c]
        v = nan_to_null(F.col(c).cast("double"))
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"_lw{i}"), F.lit(None).cast("double").alias(f"_uw{i}"),
                     F.lit(0).cast("long").alias(f"_o{i}")]
            continue
        lf, uf = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        aggs += [
            F.min(F.when(v >= F.lit(lf), v)).alias(f"_lw{i}"),
            F.max(F.when(v <= F.lit(uf), v)).alias(f"_uw{i}"),
            F.count_if((v < F.lit(lf)) | (v > F.lit(uf))).alias(f"_o{i}"),
        ]
    wide = df.agg(*aggs)
    fields = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        lf = None if q1 is None else q1 - k * (q3 - q1)
        uf = None if q1 is None else q3 + k * (q3 - q1)
        fields.append((c, [
            ("column_name", F.lit(c)),
            ("q1", F.lit(q1).cast("double")), ("median", F.lit(med).cast("double")),
            ("q3", F.lit(q3).cast("double")),
            ("lower_fence", F.lit(lf).cast("double")), ("upper_fence", F.lit(uf).cast("double")),
            ("lower_whisker", F.col(f"_lw{i}")), ("upper_whisker", F.col(f"_uw{i}")),
            ("outlier_count", F.col(f"_o{i}").cast("long")),
        ]))
    return _per_column(wide, fields)
