"""Surrogate keys that last: a stored map from natural keys to numbers.

A natural key that has once been given a number keeps it in every later load.
New ones continue after the largest number so far. Keys are only ever appended,
so a load that breaks off can be repeated. Loads that share a map run one after
the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.numbering import dense_numbers
from millrace.sources.sinks import append_table
from millrace.sources.tables import existing_table


def with_lasting_keys(rows: DataFrame, natural: list[str], name: str, path: str, start: int = 1) -> DataFrame:
    """``rows`` plus their number ``name`` from the key map at ``path``, which learns the natural keys that it lacks.

    No part of a natural key may be null. Numbers begin with ``start``.
    """
    keys = rows.select(*natural).distinct()
    known = existing_table(rows.sparkSession, path)
    last = None
    if known is not None:
        keys = keys.join(known, natural, "left_anti")
        last = known.agg(F.max(name)).first()[0]
    numbered = dense_numbers(keys, natural, name, start if last is None else last + 1)
    return rows.join(append_table(numbered, path), natural)
