"""Landed files as a stream: one row per file with its name, landing time and content.

Files are read whole (``wholetext``) by Structured Streaming's file source,
which records in its checkpoint which files each batch took: a restart
reads no file twice and skips none. The landing time is the file's
modification time, and files are taken oldest first.

Feeds with very many small files can deliver them in bundles instead: Parquet
files with a row per landed file. A batch then opens a few bundles and not
each landed file by itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

EPOCH = "1970-01-01 00:00:00"

#: By default Spark skips files a week older than the newest one seen; landed files are never too late.
NEVER_EXPIRES = "36500d"


#: A row of a bundle: one landed file.
BUNDLE_SCHEMA = "file_name string, landed_at timestamp_ntz, content string"


def relative_name(path_col, root: str):
    """The file's path below ``root``, whatever URI scheme prefix the source adds."""
    return F.regexp_replace(path_col, "^.*?" + re.escape(root.rstrip("/")) + "/", "")


def utc_wall_clock(ts_col):
    """An instant as the UTC wall clock, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts_col), F.lit(EPOCH).cast("timestamp_ntz"))


def _oldest_first(spark: SparkSession, max_files: int, archive_dir: str | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFilesPerTrigger", max_files).option("maxFileAge", NEVER_EXPIRES)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader


def bundled_files(spark: SparkSession, root: str, pattern: str = "*.parquet", max_bundles: int = 8,
                  archive_dir: str | None = None) -> DataFrame:
    """Stream of the landed files in the bundles under ``root``: the columns of ``landed_files``.

    Bundles are taken oldest first, so a bundle's files should have landed
    after those of all older bundles. ``archive_dir`` takes loaded bundles.
    """
    return (
        _oldest_first(spark, max_bundles, archive_dir)
        .schema(BUNDLE_SCHEMA)
        .parquet(f"{root.rstrip('/')}/{pattern}")
    )


def landed_files(spark: SparkSession, root: str, pattern: str = "*", max_files: int = 1000,
                 archive_dir: str | None = None) -> DataFrame:
    """Stream of landed files under ``root`` matching ``pattern``: file_name, landed_at, content.

    With ``archive_dir``, a folder outside ``root``, Spark moves files there
    once their batch is complete and the next one is planned; otherwise they
    stay where they landed. Either way no file is read twice.
    """
    raw = (
        _oldest_first(spark, max_files, archive_dir)
        .format("text")
        .option("wholetext", True)
        .schema("value string")
        .load(f"{root.rstrip('/')}/{pattern}")
    )
    return raw.select(
        relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("content"),
    )
