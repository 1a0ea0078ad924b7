"""Looking at a few rows: first rows, a reproducible sample, the latest row.

All three are top-k selections, planned as ``TakeOrderedAndProject``: every
partition keeps its own k best rows and only those are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head_rows(df: DataFrame, n: int = 5, order: str = "row_no") -> DataFrame:
    """The ``n`` rows with the smallest ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def sample_rows(df: DataFrame, n: int = 100, seed: int = 42, key: str = "row_no") -> DataFrame:
    """Exactly min(n, rows) distinct rows, drawn without replacement.

    Rows are ranked by a seeded hash of their unique ``key`` and the first
    ``n`` are taken, so the sample depends only on the seed and the data,
    never on partitioning, and every row can be chosen.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def latest_row(df: DataFrame, *order: str) -> DataFrame:
    """The one row that is largest by ``order`` (later names break ties)."""
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(1)
