"""Parsing compound catalog text with built-in string expressions.

Phone catalogs pack several facts into one text: a weight may list several
configurations ('331 g (Wi-Fi) / 341 g (3G/LTE) (11.68 oz)'), and body
dimensions come as 'H x W x D mm (...)'. These helpers turn such text into
columns without any Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Separator between weight configurations after normalisation.
VARIANT_SEPARATOR = "//"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def to_number(c: Column) -> Column:
    """The text as a double when it spells a decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def has_variants(weight_text: Column) -> Column:
    """Whether a weight text lists several configurations ('/' or ',')."""
    return weight_text.contains("/") | weight_text.contains(",")


def normalize_separators(weight_text: Column) -> Column:
    """',' becomes '/', then '/ ' becomes '//', so '3G/LTE' keeps its slash."""
    return F.replace(F.replace(weight_text, F.lit(","), F.lit("/")), F.lit("/ "), F.lit(VARIANT_SEPARATOR))


def weight_variant_texts(weight_text: Column) -> Column:
    """Array of variant texts: split on '//' when the text lists variants, else the text itself."""
    return F.when(
        has_variants(weight_text),
        F.split(normalize_separators(weight_text), VARIANT_SEPARATOR),
    ).otherwise(F.array(weight_text))


def weight_grams(variant_text: Column) -> Column:
    """Stripped text before the first lower-case 'g', as a number."""
    return to_number(strip(F.substring_index(variant_text, "g", 1)))


def weight_label(variant_text: Column) -> Column:
    """Text between the first and second 'g', stripped, cut before ')', minus its first character.

    NULL when the variant has no 'g'.
    """
    after_g = F.get(F.split(variant_text, "g"), 1)
    cut = F.substring_index(strip(after_g), ")", 1)
    return F.substr(cut, F.lit(2))


def dimension_parts(dimension_text: Column) -> Column:
    """Text before the first 'mm', split on ' x '."""
    return F.split(F.substring_index(dimension_text, "mm", 1), " x ")


def dimension_part(parts: Column, i: int) -> Column:
    """Part ``i`` of split dimensions as a number; NULL when missing or not a number."""
    return to_number(strip(F.get(parts, i)))
