"""Time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sortable text of a timestamp's place within its year: month, day, time of day.
_YEAR_POSITION = "MMdd HH:mm:ss.SSSSSS"


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    The year difference, minus one when as_of's month, day and time of day
    come before the birth's; so a 29 February birth turns one year older on
    1 March in years without a leap day.
    """
    before_birthday = F.date_format(as_of, _YEAR_POSITION) < F.date_format(birth, _YEAR_POSITION)
    return (F.year(as_of) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def ts_literal(text: str) -> Column:
    """A timestamp-without-zone literal from 'YYYY-MM-DD HH:MM:SS'."""
    return F.lit(text).cast("timestamp_ntz")
