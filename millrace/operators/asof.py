"""As-of merge: the version of a key that was the latest at an instant.

Points and versions of a key are put in time order and every point takes the
last version before it, so nobody compares each point with each version. Time
is cut into buckets, which are sorted in tasks of their own; each starts with
the last version of the buckets before it. A key with a long history or many
points is therefore spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_month(at: Column) -> Column:
    return F.trunc(at, "month")


def with_latest_version(points: DataFrame, versions: DataFrame, key: str, at: str, start: str,
                        bucket: Callable[[Column], Column] = by_month) -> DataFrame:
    """``points`` plus ``version``: all columns of the key's version with the largest ``start`` up to ``at``.

    It is null where no version has started yet, or the key or instant is null.
    Starts are unique within a key. ``bucket`` grows with time.
    """
    version, point = F.struct(*versions.columns), F.struct(*points.columns)
    begun = versions.select(F.col(key).alias("key"), F.col(start).cast("timestamp_ntz").alias("ts"), version.alias("version"))
    begun = begun.withColumn("bucket", bucket(F.col("ts")))
    asked = points.select(F.col(key).alias("key"), F.col(at).cast("timestamp_ntz").alias("ts"), point.alias("point"))
    asked = asked.withColumn("bucket", bucket(F.col("ts")))

    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = begun.groupBy("key", "bucket").agg(F.max_by("version", "ts").alias("version"))
    carried = (last.unionByName(asked.select("key", "bucket").distinct(), allowMissingColumns=True)
               .groupBy("key", "bucket").agg(F.first("version", ignorenulls=True).alias("version"))
               .withColumn("version", F.last("version", ignorenulls=True).over(before)).where("version IS NOT NULL"))
    events = begun.unionByName(asked, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # Carried versions have no instant and so come first; at equal instants, versions come before points.
    order = Window.partitionBy("key", "bucket").orderBy(F.asc_nulls_first("ts"), F.col("point").isNotNull())
    latest = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.withColumn("version", latest).where("point IS NOT NULL").select("point.*", "version")
