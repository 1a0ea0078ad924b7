"""Position tracking stream: enrich arriving positions with the nearest country and append them.

Each landed payload file is validated (``sources.positions``); valid
positions get the nearest place (the place table is static and small, so
the enrichment is a stateless per-row step, no join state); distance and
coordinates are rounded half away from zero to 1, 6 and 6 decimals for the
location table; rejected payloads go to a quarantine. Outputs of batch k are
written to ``batch=k`` folders with overwrite, so a replayed batch adds
nothing; the file source's checkpoint makes a restart skip no file and read
none twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.positions import nearest_places
from millrace.sources.positions import parse_positions, rejected_payloads, valid_positions
from millrace.streaming.files import bundled_files, landed_files, utc_wall_clock

LOCATION_COLUMNS = ["file_name", "country", "continent", "distance", "iss_latitude", "iss_longitude",
                    "event_ts", "processed_at"]


def location_rows(nearest_df: DataFrame) -> DataFrame:
    """Rows of the location table: rounded distance and coordinates, processing time."""
    return nearest_df.select(
        "file_name",
        F.col("place_name").alias("country"),
        "continent",
        F.round("distance_km", 1).cast("decimal(6,1)").alias("distance"),
        F.round("latitude", 6).cast("decimal(9,6)").alias("iss_latitude"),
        F.round("longitude", 6).cast("decimal(9,6)").alias("iss_longitude"),
        "event_ts",
        utc_wall_clock(F.current_timestamp()).alias("processed_at"),
    )


class PositionSink:
    """``foreachBatch`` handler writing the location table and the quarantine."""

    def __init__(self, places: DataFrame, out_dir: str):
        self.places = places
        self.locations = os.path.join(out_dir, "locations")
        self.quarantine = os.path.join(out_dir, "quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_positions(batch.withColumnRenamed("content", "payload")).drop("payload").persist()
        try:
            rows = location_rows(nearest_places(valid_positions(parsed), self.places))
            rows.write.mode("overwrite").parquet(os.path.join(self.locations, f"batch={batch_id}"))
            rejected_payloads(parsed).write.mode("overwrite").parquet(os.path.join(self.quarantine, f"batch={batch_id}"))
        finally:
            parsed.unpersist()


def run_position_tracking(spark: SparkSession, landing_dir: str, places: DataFrame, out_dir: str,
                          checkpoint_dir: str, pattern: str = "*", max_files: int = 10000,
                          available_now: bool = True, processing_time: str = "1 minute", bundled: bool = False):
    """Start (and, with ``available_now``, finish) the position tracking stream.

    With ``bundled``, ``pattern`` and ``max_files`` mean bundles of landed files.
    """
    sink = PositionSink(places, out_dir)
    source = bundled_files if bundled else landed_files
    writer = (
        source(spark, landing_dir, pattern, max_files)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query, sink
