"""Card number checks, as built-in column expressions.

A stored card is valid when, after removing leading and trailing ASCII white
space, it is one or more ASCII digits passing the Luhn checksum. Spark's
``luhn_check`` does the checksum on the JVM inside whole-stage codegen; the
digit pattern in front of it rejects signs, inner spaces, dashes and
non-ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around a card: space, tab, CR, LF, form feed, vertical tab.
ASCII_SPACE_CLASS = "[ \\t\\r\\n\\f\\x0B]"


def strip_ascii(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (Spark's trim keeps tabs)."""
    return F.regexp_replace(c, f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def card_is_valid(card: Column) -> Column:
    """NULL for a NULL card, else whether the stripped text is digits passing Luhn."""
    stripped = strip_ascii(card)
    return (
        F.when(card.isNull(), F.lit(None).cast("boolean"))
        .otherwise(stripped.rlike("^[0-9]+$") & F.call_function("luhn_check", stripped))
    )


def card_status(card: Column) -> Column:
    """'valid', 'invalid', or 'unknown' for a missing card."""
    valid = card_is_valid(card)
    return (
        F.when(valid.isNull(), F.lit("unknown"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
