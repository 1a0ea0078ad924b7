"""Landed satellite-position payloads: validation, typed rows and a quarantine.

A payload is valid when it is one JSON object whose ``timestamp`` is a JSON
integer (a quoted number is not) and whose ``iss_position`` object holds
``latitude`` and ``longitude``, each a JSON string or number spelling a
decimal number, within [-90, 90] and [-180, 180]. Key order, white space
and other keys do not matter. Parsing uses ``from_json`` with an explicit
schema: a ``long`` field rejects quoted and fractional timestamps, and the
coordinate fields are read as text so both spellings pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "timestamp long, iss_position struct<latitude: string, longitude: string>"

# A plain decimal number: optional sign, digits, optional fraction.
COORDINATE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Seconds since 1970 of the years 1 to 9999, which timestamps can hold.
TIMESTAMP_RANGE = (-62135596800, 253402300799)

EPOCH = "1970-01-01 00:00:00"

POSITION_COLUMNS = ["file_name", "event_ts", "latitude", "longitude", "landed_at"]


def _is_object(payload: Column) -> Column:
    """One JSON object, with nothing but JSON white space around its braces.

    Spark's JSON functions stop after the first value and ignore what
    follows, so the payload is also parsed inside an array and inside an
    object. Content after the first object either makes one of the two
    wrappers invalid or gives the array a second element.
    """
    text = F.btrim(payload, F.lit(" \t\r\n"))
    in_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    return text.startswith("{") & text.endswith("}") & (in_array == 1) & in_object.isNotNull()


def _as_written(payload: Column, p: Column, name: str) -> Column:
    """A coordinate's text. ``from_json`` gives a number such as 0.0001 as 1.0E-4; a variant keeps its digits."""
    text = p["iss_position"][name]
    exact = F.try_variant_get(F.try_parse_json(payload), f"$.iss_position.{name}", "string")
    return F.when(text.contains("E"), F.coalesce(exact, text)).otherwise(text)


def _checked(payload: Column, p: Column, is_object: Column) -> list[Column]:
    """Typed position and rejection reason from one parsed payload ``p``."""
    lat_text = _as_written(payload, p, "latitude")
    lon_text = _as_written(payload, p, "longitude")
    lat = lat_text.try_cast("double")
    lon = lon_text.try_cast("double")
    reason = (
        F.when(~is_object, F.lit("not a JSON object"))
        .when(p["timestamp"].isNull(), F.lit("timestamp missing or not an integer"))
        .when(~p["timestamp"].between(*TIMESTAMP_RANGE), F.lit("timestamp out of range"))
        .when(lat_text.isNull() | lon_text.isNull(), F.lit("position missing"))
        .when(~lat_text.rlike(COORDINATE_PATTERN) | ~lon_text.rlike(COORDINATE_PATTERN),
              F.lit("coordinate not a decimal number"))
        .when((lat < -90) | (lat > 90), F.lit("latitude out of range"))
        .when((lon < -180) | (lon > 180), F.lit("longitude out of range"))
    )
    event_ts = F.timestamp_add("SECOND", p["timestamp"], F.lit(EPOCH).cast("timestamp_ntz"))
    return [
        F.when(reason.isNull(), event_ts).alias("event_ts"),
        F.when(reason.isNull(), lat).alias("latitude"),
        F.when(reason.isNull(), lon).alias("longitude"),
        reason.alias("reason"),
    ]


def parse_positions(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Every feed row with its parsed position and a rejection reason (NULL when valid).

    The parsed payload comes out of a generator, so neither the checks, which
    read it many times, nor later filters on the reason parse the text again.
    """
    is_object = F.coalesce(_is_object(F.col(payload)), F.lit(False))
    read = F.from_json(F.col(payload), PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"})
    parsed = feed.select("*", F.inline(F.array(F.struct(read.alias("_read"), is_object.alias("_is_object")))))
    return parsed.select(*feed.columns, *_checked(F.col(payload), F.col("_read"), F.col("_is_object")))


def valid_positions(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*POSITION_COLUMNS)


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "landed_at", "reason")


def ingest_positions(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid positions, quarantined payloads); each feed row lands in exactly one."""
    parsed = parse_positions(feed)
    return valid_positions(parsed), rejected_payloads(parsed)
