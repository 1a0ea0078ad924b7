"""Ranking within groups.

``rank_in_group`` gives SQL ``RANK()`` semantics (ties share a rank and leave
gaps) without a window over the rows themselves. A window partitioned by
group sends a whole group to one task, so a group holding a third of the
table would be sorted by a single task. Instead the rows are counted per
(group, value) with a partial aggregate, the window runs over those distinct
values only, and the ranks are joined back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(df: DataFrame, group: list[str], value: str, rank_col: str = "rank",
                  descending: bool = True) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows of the same group with a larger value.

    With ``descending=False`` the rank counts smaller values instead. Rows
    with a NULL value get a NULL rank.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, value]
    ranks = counts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = df.join(ranks, cond, "left")
    return joined.select(*df.columns, rank_col)


def top_per_group(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose value is the largest of their group; all tied rows are kept.

    A grouped maximum (partial aggregation, skew-safe) joined back on (group, value).
    """
    best = df.groupBy(*group).agg(F.max(value).alias("_best"))
    best = best.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(group)], "_best")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(group)] + [F.col(value) == F.col("_best")]
    return df.join(best, cond, "left_semi")
