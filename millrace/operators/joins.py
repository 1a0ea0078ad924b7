"""Joins of tables that share column names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_suffixed(left: DataFrame, right: DataFrame, on: str, how: str = "left", suffix: str = "_right") -> DataFrame:
    """Join on the column ``on``; other columns of ``right`` whose names clash get the suffix.

    A row with k matches gives k rows. A name that clashes with its suffix, too, gets it again.
    """
    taken, names = set(left.columns) | set(right.columns), {}
    for name in right.columns:
        if name != on and name in left.columns:
            new = name + suffix
            while new in taken:
                new += suffix
            names[name] = new
            taken.add(new)
    return left.join(right.withColumnsRenamed(names), on, how)
