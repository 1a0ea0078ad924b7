"""Dense row numbers in a total order, without moving the table to one task.

A window ``row_number()`` without ``partitionBy`` runs on a single task. Here
the table is range-partitioned and sorted by the order columns; every row
learns its partition and its position inside it from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33 bits); per-partition row counts, one row per partition, give
each partition its starting number. The sorted, tagged table is
stored first so recomputation after a lost executor cannot change
the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.sinks import stored

_LOW_BITS = 33


def dense_numbers(df: DataFrame, order: list[str], name: str, start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: start, start + 1, ... following ``order`` (which should be a total order)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    tagged = stored(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))),
        "numbered",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long"))
        .drop("_mid", "_part", "_pos", "_off")
    )
