"""Reading the raw input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Jobs select the columns they use right after the read, so Spark
prunes the scan to those columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PHONE_MEASUREMENTS = [
    "battery_power", "clock_speed", "fc", "int_memory", "m_dep", "mobile_wt",
    "n_cores", "pc", "px_height", "px_width", "ram", "sc_h", "sc_w", "talk_time",
]

PHONE_SPEC_COLUMNS = [
    "row_no", "id", "phone_id", "battery_power", "blue", "clock_speed", "dual_sim",
    "fc", "four_g", "int_memory", "m_dep", "mobile_wt", "n_cores", "pc",
    "px_height", "px_width", "ram", "sc_h", "sc_w", "talk_time", "three_g",
    "touch_screen", "wifi", "price_range",
]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def existing_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table read into fewer partitions than cores before CPU-heavy per-row work.

    Large inputs already arrive in many splits and pass through unchanged;
    a table that fits in one file split (one task) is redistributed round
    robin so that parsing uses every core.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)
