"""A type-2 history on storage that goes on from run to run.

Every run writes a folder of its own with what it changed: the versions that
it closed, all versions that are open after it, and the keys it skipped for
repeating. Closed versions are therefore written once, however long the
history gets. A run counts once the table ``runs`` names its folder. That row
is written last, so a run that broke off leaves a folder that nobody reads and
can simply be run again, and a run that is complete is not run twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.history import scd2_apply
from millrace.sources.tables import existing_table

RUNS_SCHEMA = "run_at timestamp_ntz, folder string"


def complete_runs(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each complete run by its instant, in the order of the runs."""
    runs = existing_table(spark, os.path.join(path, "runs"), RUNS_SCHEMA)
    if runs is None:
        return {}
    first = runs.groupBy(F.col("run_at").cast("string").alias("run_at")).agg(F.min("folder").alias("folder"))
    return {row.run_at: row.folder for row in first.orderBy("run_at").collect()}


def _store_run(history: DataFrame, skipped: DataFrame, path: str, run_at: str) -> None:
    spark, folder = history.sparkSession, f"run-{uuid.uuid4().hex}"
    history = history.persist()
    history.where(F.col("valid_to").isNotNull()).write.parquet(os.path.join(path, folder, "closed"))
    history.where(F.col("valid_to").isNull()).write.parquet(os.path.join(path, folder, "open"))
    skipped.write.parquet(os.path.join(path, folder, "skipped"))
    history.unpersist()
    done = spark.createDataFrame([(run_at, folder)], "run_at string, folder string")
    done.select(F.col("run_at").cast("timestamp_ntz").alias("run_at"), "folder").coalesce(1).write.mode("append").parquet(
        os.path.join(path, "runs"))


def _read(spark: SparkSession, path: str, folders: Iterable[str], part: str) -> DataFrame:
    return spark.read.parquet(*(os.path.join(path, folder, part) for folder in folders))


def start_history(history: DataFrame, skipped: DataFrame, path: str, run_at: str) -> None:
    """Store a history that was built in another way as the state after the run at ``run_at``."""
    if complete_runs(history.sparkSession, path):
        raise ValueError(f"{path} already holds a history")
    _store_run(history, skipped, path, run_at)


def run_next(spark: SparkSession, path: str, source: DataFrame, run_at: str, key: str, check: list[str],
             close_missing: bool = False) -> bool:
    """Apply one snapshot run to the stored history; False if that run had been completed before.

    Only versions that are open are read and compared. A run earlier than the
    last complete one is refused, since later runs have built on the state
    without it.
    """
    runs = complete_runs(spark, path)
    if run_at in runs:
        return False
    last = max(runs, default=None)
    if last and run_at < last:
        raise ValueError(f"the history already holds the run at {last}")
    open_now = _read(spark, path, [runs[last]], "open") if last else None
    source = source.persist()
    _store_run(*scd2_apply(open_now, source, run_at, key, check, close_missing), path, run_at)
    source.unpersist()
    return True


def run_snapshots(spark: SparkSession, runs: Iterable[tuple[str, DataFrame]], key: str, check: list[str], path: str,
                  close_missing: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply snapshot runs (instant, source) in order; returns the whole history and the skipped keys."""
    for run_at, source in runs:
        run_next(spark, path, source, run_at, key, check, close_missing)
    return read_history(spark, path), read_skipped(spark, path)


def read_history(spark: SparkSession, path: str, run_at: str | None = None) -> DataFrame:
    """The whole history as it was after the run at ``run_at``, by default the last one."""
    runs = complete_runs(spark, path)
    at = run_at or max(runs, default=None)
    if at not in runs:
        raise ValueError(f"{path} holds no complete run at {at}")
    closed = _read(spark, path, (folder for run, folder in runs.items() if run <= at), "closed")
    return closed.unionByName(_read(spark, path, [runs[at]], "open"))


def read_skipped(spark: SparkSession, path: str) -> DataFrame:
    """The keys that were skipped, each once per run: key and run_at."""
    return _read(spark, path, complete_runs(spark, path).values(), "skipped")


def run_changes(spark: SparkSession, path: str, run_at: str, key: str, value: str) -> DataFrame:
    """The versions that one run opened, with ``previous_<value>`` of the version that it closed for them.

    change is 'changed' where there is such a version, else 'new'.
    """
    folder = [complete_runs(spark, path)[run_at]]
    at = F.lit(run_at).cast("timestamp_ntz")
    closed = _read(spark, path, folder, "closed").where(F.col("valid_to") == at).select(
        key, F.col(value).alias(f"previous_{value}"), F.lit("changed").alias("change"))
    opened = _read(spark, path, folder, "open").where(F.col("valid_from") == at)
    return opened.join(closed, key, "left").withColumn("change", F.coalesce("change", F.lit("new")))
