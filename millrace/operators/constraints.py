"""Table constraints checked before a load: NOT NULL columns and unique keys.

Every rule is counted in one pass per kind (one aggregate for all NULL
counts, one grouped count per key with partial aggregation), and a load
that breaks any rule writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_constraints(df: DataFrame, not_null: list[str], unique: list[str]) -> DataFrame:
    """One row per rule: rule ('not_null:c' or 'unique:c'), violations, passed.

    For a unique rule, violations counts the key values found on more than one row.
    """
    spark = df.sparkSession
    parts = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).cast("long").alias("violations"))
            for c in not_null]))))
    for key in unique:
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
                    .agg(F.count(F.lit(1)).alias("violations")))
        parts.append(repeated.select(F.lit(f"unique:{key}").alias("rule"), F.col("violations").cast("long")))
    if not parts:
        return spark.createDataFrame([], "rule string, violations long, passed boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def load_if_valid(df: DataFrame, checks: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write ``df`` to ``path`` only when every rule passed; returns whether it was written.

    Loading the same extract again replaces it.
    """
    failed = checks.where(~F.col("passed")).count()
    if failed:
        return False
    df.write.mode(mode).parquet(path)
    return True
