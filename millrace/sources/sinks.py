"""Writing results: CSV and JSON folders, tables, views, and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import shared_dir
from millrace.sources.tables import existing_table


def write_csv(df: DataFrame, path: str, include: list[str] | None = None, drop: list[str] | None = None) -> str:
    """Write a headed CSV folder, replacing an earlier run's output at ``path``."""
    out = df
    if include is not None:
        out = out.select(*include)
    if drop:
        out = out.drop(*drop)
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write one JSON object per row. NULL fields are written as JSON null, so they read back as NULL."""
    (df.write.mode("overwrite")
       .option("ignoreNullFields", False)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .json(path))
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records with an explicit schema (no inference)."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store a result as a Parquet table folder, replaced on rerun."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append a batch to the Parquet table at ``path`` and return the whole table.

    The first batch creates the table with its own columns and types. Later
    batches are matched by name and cast to the table's types; a value that
    doesn't fit and a missing or unknown column are errors, so nothing is
    written then. Files that are already there stay as they are.
    """
    spark = df.sparkSession
    table = existing_table(spark, path)
    if table is not None:
        if set(df.columns) != set(table.columns):
            raise ValueError(f"the batch has the columns {df.columns}, the table {table.columns}")
        df = df.select(*(F.col(field.name).cast(field.dataType) for field in table.schema))
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result as a temporary view that later queries read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several later steps read to the cluster's shared folder and read it back.

    Later steps start from files that every executor can reach, so a lost
    executor cannot change generated ids or repeat a long history of work,
    and nothing stays cached once a table has been replaced.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
