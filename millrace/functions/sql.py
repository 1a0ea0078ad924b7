"""Functions that SQL users can call by name, written in SQL, so that Spark plans them like any other expression."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.functions.cards import ASCII_SPACE_CLASS

CARD_IS_VALID = f"""
CREATE OR REPLACE TEMPORARY FUNCTION card_is_valid(card STRING) RETURNS BOOLEAN
COMMENT 'NULL for a NULL card, else whether it is digits that pass the Luhn checksum, white space around them aside'
RETURN CASE WHEN card IS NULL THEN NULL
            ELSE regexp_replace(card, r'^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$', '') RLIKE '^[0-9]+$'
                 AND luhn_check(regexp_replace(card, r'^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$', '')) END
"""


def register_functions(spark: SparkSession) -> None:
    """Make the functions known to the session."""
    spark.sql(CARD_IS_VALID)
