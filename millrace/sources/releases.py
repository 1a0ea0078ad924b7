"""Tables that are replaced as a whole without touching what readers have open.

Each release of a table is written to a new folder; a row in ``releases`` then
names it. Readers take the newest release of each name, so they never meet a
half-written one, and a write that broke off is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import existing_table

SCHEMA = "name string, number long, folder string"


def _newest(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    releases = existing_table(spark, os.path.join(path, "releases"), SCHEMA)
    if releases is None:
        return {}
    newest = releases.groupBy("name").agg(F.max(F.struct("number", "folder")).alias("release"))
    return {row["name"]: tuple(row["release"]) for row in newest.collect()}


def release(df: DataFrame, path: str, name: str) -> None:
    """Write ``df`` as the newest release of the table ``name`` under ``path``."""
    spark, folder = df.sparkSession, f"{name}-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(path, folder))
    number = _newest(spark, path).get(name, (0,))[0] + 1
    spark.createDataFrame([(name, number, folder)], SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(path, "releases"))


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """The newest releases of all tables under ``path``, which have the same columns, as one table."""
    return spark.read.parquet(*(os.path.join(path, folder) for _, folder in _newest(spark, path).values()))
