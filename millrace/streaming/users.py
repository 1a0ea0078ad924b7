"""User feed stream: append landed users once, quarantine bad lines, log the age trend.

Each micro-batch of landed files is parsed (``sources.users``); accepted
users get ids continuing from earlier batches and are appended to the user
table, rejected lines go to the quarantine, and every file with at least
one accepted user adds one run to the trend log with the average age of all
users so far at the file's landing time.

Exactly once: the file source's checkpoint fixes which files each batch id
holds, and every output of batch k is written to its own ``batch=k``
folder with overwrite, reading earlier state only from batches below k. A
replayed batch therefore rewrites the same rows instead of adding them.

A batch reads the state that the one before it left, not the users of all
earlier batches; of their births, only those in the minutes of the year in
which its own files landed. Once the batch's lines are parsed, the users, the
quarantine, the trend and the births follow from them side by side.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.plans.users import TREND_COLUMNS, add_births, birth_times, number_users, trend_rows, trend_runs
from millrace.sources.users import USER_COLUMNS, accepted_users, parse_lines, rejected_lines, split_lines
from millrace.streaming.files import bundled_files, landed_files

#: Columns of the state that a batch leaves to the next one.
BIRTH_COUNTS = "minute int, users long, years long"
BIRTHS = "minute int, place string, year int"
PROGRESS = "last_id long, run_no long, average int"


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The steps' results. Each runs in a thread of its own, so that small Spark jobs share the executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


class UserFeedSink:
    """``foreachBatch`` handler writing the user table, the quarantine, the trend log and the log of loaded files."""

    def __init__(self, out_dir: str):
        self.users = os.path.join(out_dir, "users")
        self.quarantine = os.path.join(out_dir, "quarantine")
        self.trend = os.path.join(out_dir, "age_trend")
        self.load_log = os.path.join(out_dir, "load_log")
        #: State that the next batch goes on from: counts per birth minute, exact births, and the last id, run and average.
        self.birth_counts = os.path.join(out_dir, "state", "birth_counts")
        self.births = os.path.join(out_dir, "state", "births")
        self.progress = os.path.join(out_dir, "state", "progress")

    def _write(self, df: DataFrame, path: str, batch_id: int) -> DataFrame:
        """Write the batch's rows; returns them as they are stored, without asking the files for their columns."""
        df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
        return self._written(df.sparkSession, path, batch_id, df.schema)

    def _written(self, spark: SparkSession, path: str, batch_id: int, schema: StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(os.path.join(path, f"batch={batch_id}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        # Accepted and rejected lines come from the same parsed rows, so no line is parsed twice.
        parsed = parse_lines(split_lines(files)).persist()
        accepted = accepted_users(parsed)
        runs = user_runs(accepted).persist()
        try:
            self._append(files, accepted, rejected_lines(parsed), runs, batch_id)
        finally:
            runs.unpersist()
            parsed.unpersist()
            files.unpersist()

    def _append(self, files: DataFrame, accepted: DataFrame, rejected: DataFrame, runs: DataFrame, batch_id: int) -> None:
        spark = accepted.sparkSession
        counts = births = None
        last = Row(last_id=0, run_no=0, average=0)
        if batch_id:
            counts = self._written(spark, self.birth_counts, batch_id - 1, BIRTH_COUNTS)
            births = spark.read.schema(f"{BIRTHS}, batch int").parquet(self.births).where(F.col("batch") < batch_id)
            last = self._written(spark, self.progress, batch_id - 1, PROGRESS).first()
        checks = runs.agg(F.sum("users").alias("users"), *[F.sum(f"no_{c}").alias(c) for c in USER_COLUMNS]).first()
        if any(checks[c] for c in USER_COLUMNS):
            raise ValueError(f"user rows with NULLs refused: {checks.asDict()}")

        def append_users() -> None:
            users = self._write(number_users(accepted, last["last_id"] + 1).select("id", *USER_COLUMNS), self.users, batch_id)
            self._write(load_log(files, users, rejected), self.load_log, batch_id)

        def keep_births() -> None:
            born = self._write(birth_times(accepted), self.births, batch_id)
            self._write(add_births(counts, born).coalesce(1), self.birth_counts, batch_id)

        trend, *_ = side_by_side(spark, lambda: self._log_trend(accepted, runs, counts, births, last, batch_id), append_users, keep_births,
                                 lambda: self._write(rejected, self.quarantine, batch_id))
        # A batch without users leaves the trend as it was.
        newest = lambda name, value: F.coalesce(F.max_by(name, "run_no"), F.lit(value))
        self._write(trend.agg(F.lit(last["last_id"] + (checks["users"] or 0)).cast("long").alias("last_id"),
                              newest("run_no", last["run_no"]).cast("long").alias("run_no"),
                              newest("current_avg_age", last["average"]).cast("int").alias("average")), self.progress, batch_id)

    def _log_trend(self, users: DataFrame, runs: DataFrame, counts: DataFrame | None, births: DataFrame | None, last: Row,
                   batch_id: int) -> DataFrame:
        """Write the batch's runs."""
        runs = runs.select("file_name", "created_at", "run_order")
        sums = trend_runs(users.sparkSession, counts, births, users.join(runs.drop("created_at"), "file_name"), runs)
        return self._write(trend_rows(sums, last["run_no"] + 1, last["average"]).select(*TREND_COLUMNS), self.trend, batch_id)


def user_runs(users: DataFrame) -> DataFrame:
    """One row per file with users: its place in the batch, its users, and for each column how many of them lack a value."""
    return users.groupBy("file_name").agg(
        F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("users"),
        *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in USER_COLUMNS],
    ).withColumn("run_order", F.row_number().over(Window.orderBy("created_at", "file_name")))


def load_log(files: DataFrame, users: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per landed file: accepted users and their first and last id, and rejected lines. Files without either count, too."""
    accepted = users.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    refused = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_count"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return files.select("file_name", "landed_at").join(accepted, "file_name", "left").join(refused, "file_name", "left").select(
        "file_name", "landed_at", zero("accepted_count"), zero("rejected_count"), "first_id", "last_id")


def run_user_feed(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  pattern: str = "*", max_files: int = 1000, available_now: bool = True,
                  processing_time: str = "1 minute", archive_dir: str | None = None, bundled: bool = False):
    """Start (and, with ``available_now``, finish) the user feed stream. ``archive_dir`` takes the loaded files.

    With ``bundled``, ``pattern`` and ``max_files`` mean bundles of landed files.
    """
    sink = UserFeedSink(out_dir)
    source = bundled_files if bundled else landed_files
    writer = (
        source(spark, landing_dir, pattern, max_files, archive_dir)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query, sink
