"""Satellite position tracking: ingest landed payloads, nearest country, routing by continent.

Positions are validated and typed by ``sources.positions``; each valid
position gets the nearest country centroid within 9,999 km; positions are
then routed to one output per continent with a message naming it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.nearest import nearest_place as nearest
from millrace.operators.nearest import nearest_row
from millrace.operators.numbering import dense_numbers
from millrace.operators.sampling import latest_row
from millrace.session import shared_dir
from millrace.sources.csv_files import read_csv_positional
from millrace.sources.positions import ingest_positions, parse_positions, rejected_payloads, valid_positions
from millrace.sources.sinks import append_table, read_json, stored, write_json, write_table
from millrace.sources.tables import read_table, spread_small_input

# Largest distance, in km, at which a place still counts as near.
MAX_DISTANCE_KM = 9999.0

NEAREST_COLUMNS = ["file_name", "event_ts", "latitude", "longitude", "place_country", "place_name",
                   "continent", "distance_km"]
NEAREST_SCHEMA = ("file_name string, event_ts timestamp_ntz, latitude double, longitude double, "
                  "place_country string, place_name string, continent string, distance_km double")
ROUTE_PREFIX = "continent_"
MESSAGE_PREFIX = "ISS is closest to "


def nearest_places(positions: DataFrame, places: DataFrame, max_inline: int | None = None) -> DataFrame:
    """Each position with the nearest place's code, name and continent, and the distance in km."""
    kwargs = {} if max_inline is None else {"max_inline": max_inline}
    out = nearest(positions.select("file_name", "event_ts", "latitude", "longitude"), places,
                  max_km=MAX_DISTANCE_KM, **kwargs)
    return out.select("file_name", "event_ts", "latitude", "longitude",
                      F.col("_key").alias("place_country"), F.col("_name").alias("place_name"),
                      F.col("_group").alias("continent"), "distance_km")


def route_positions(nearest_df: DataFrame) -> DataFrame:
    """Positions with a place, each with its continent, route name and message."""
    return nearest_df.where(F.col("place_country").isNotNull()).select(
        "file_name", "continent",
        F.concat(F.lit(ROUTE_PREFIX), F.col("continent")).alias("route"),
        F.concat(F.lit(MESSAGE_PREFIX), F.col("continent")).alias("message"),
    )


def write_routes(routes: DataFrame, path: str) -> str:
    """One folder per continent, each holding exactly its positions."""
    routes.write.mode("overwrite").partitionBy("continent").parquet(path)
    return path


def append_positions(spark: SparkSession, files: str, places: DataFrame, table: str) -> DataFrame:
    """Load headerless position files, find each position's nearest country and append the rows to the location table.

    A line holds epoch seconds, latitude and longitude, separated by a comma
    and a space. The table has no key: a file that is loaded again appends its
    rows again. Distance and coordinates are rounded once the place is found.
    """
    lines = read_csv_positional(spark, files, "epoch long, latitude double, longitude double", header=False, sep=", ")
    found = nearest(lines, places, max_km=MAX_DISTANCE_KM)
    return append_table(found.select(
        F.col("_name").alias("country"), F.col("_group").alias("continent"),
        F.round("distance_km", 1).cast("decimal(6,1)").alias("distance"),
        F.round("latitude", 6).cast("decimal(9,6)").alias("iss_latitude"),
        F.round("longitude", 6).cast("decimal(9,6)").alias("iss_longitude"),
        F.timestamp_seconds("epoch").cast("timestamp_ntz").alias("event_ts"),
        F.current_timestamp().cast("timestamp_ntz").alias("processed_at")), table)


def distinct_continents(places: DataFrame) -> DataFrame:
    return places.select("continent").distinct()


def latest_position(positions: DataFrame) -> DataFrame:
    """The valid position with the largest event time (then landing time, then file name)."""
    return latest_row(positions, "event_ts", "landed_at", "file_name").select(
        "file_name", "event_ts", "latitude", "longitude")


def continent_passes(nearest: DataFrame) -> DataFrame:
    """Unbroken runs of positions nearest to one continent, in (event_ts, file_name) order.

    Positions far from every place have a NULL continent and form runs of
    their own. Rows are numbered in order, and a run starts where the row
    before has another continent; it ends where the next one starts.
    """
    rows = stored(dense_numbers(nearest.select("event_ts", "file_name", "continent"), ["event_ts", "file_name"], "n"),
                  "positions-in-order")
    before = rows.select((F.col("n") + 1).alias("n"), F.col("continent").alias("left"), F.col("event_ts").alias("left_at"))
    starts = rows.join(before, "n", "left").where((F.col("n") == 1) | ~F.col("continent").eqNullSafe(F.col("left")))
    passes = stored(dense_numbers(starts.drop("file_name", "left"), ["n"], "pass_no"), "passes")
    end = rows.agg(F.max("n").alias("n"), F.max("event_ts").alias("at")).first()
    following = passes.select((F.col("pass_no") - 1).alias("pass_no"), F.col("n").alias("next_n"), F.col("left_at").alias("ended_at"))
    return passes.join(following, "pass_no", "left").select(
        "pass_no", "continent", F.col("event_ts").alias("started_at"),
        F.coalesce("ended_at", F.lit(end["at"]).cast("timestamp_ntz")).alias("ended_at"),
        (F.coalesce("next_n", F.lit((end["n"] or 0) + 1)) - F.col("n")).alias("position_count"))


def closest_approaches(positions: DataFrame, places: DataFrame) -> DataFrame:
    """For every place, the position that came closest to it, however far; the earliest of equally close ones."""
    kept = ["file_name", "event_ts", "latitude", "longitude"]
    found = nearest_row(places.select("country", "name", "continent", "latitude", "longitude"), positions.select(*kept),
                        ["event_ts", "file_name"])
    return found.select("country", "name", "continent", *(F.col("nearest")[c].alias(c) for c in kept), "distance_km")


# Jobs over a folder of input tables.

def _feed(spark, base_dir):
    return spread_small_input(read_table(spark, base_dir, "position_feed"))


def _places(spark, base_dir):
    return read_table(spark, base_dir, "geo_places")


def _out(spark, out_dir, name):
    return os.path.join(out_dir, name) if out_dir else shared_dir(spark, name)


def position_json_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes valid positions and the quarantine as tables; returns the valid positions.

    The parsed feed is persisted for the two writes, so each payload is parsed once.
    """
    parsed = parse_positions(_feed(spark, base_dir)).persist()
    path = _out(spark, out_dir, "positions")
    write_table(valid_positions(parsed), os.path.join(path, "valid"))
    write_table(rejected_payloads(parsed), os.path.join(path, "quarantine"))
    parsed.unpersist()
    return spark.read.parquet(os.path.join(path, "valid"))


def nearest_place_job(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = ingest_positions(_feed(spark, base_dir))
    return nearest_places(valid, _places(spark, base_dir))


def closest_approaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = ingest_positions(_feed(spark, base_dir))
    return closest_approaches(valid, _places(spark, base_dir))


def continent_passes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return continent_passes(nearest_place_job(spark, base_dir))


def position_routing_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one folder per continent and returns the routed rows read back."""
    path = write_routes(route_positions(nearest_place_job(spark, base_dir)), _out(spark, out_dir, "routes"))
    # Folder names would otherwise be read as numbers where they look like some.
    schema = "file_name string, route string, message string, continent string"
    return spark.read.schema(schema).parquet(path).select("file_name", "continent", "route", "message")


def latest_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = ingest_positions(_feed(spark, base_dir))
    return latest_position(valid)


def distinct_continents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_continents(_places(spark, base_dir))


def json_roundtrip_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the nearest-place rows as JSON records and returns them read back with an explicit schema."""
    path = write_json(nearest_place_job(spark, base_dir), _out(spark, out_dir, "nearest_json"))
    return read_json(spark, path, NEAREST_SCHEMA)


# Reference SQL (DuckDB).

_VALID_POSITIONS_SQL = """
WITH j AS (
  SELECT file_name, landed_at, payload,
         try(json(payload)) AS doc
  FROM position_feed),
k AS (
  SELECT *, json_type(doc, '$.timestamp') AS ts_type,
         json_type(doc, '$.iss_position.latitude') AS lat_type,
         json_type(doc, '$.iss_position.longitude') AS lon_type,
         CASE WHEN json_type(doc, '$.iss_position.latitude') = 'VARCHAR' THEN json_extract_string(doc, '$.iss_position.latitude')
              ELSE CAST(json_extract(doc, '$.iss_position.latitude') AS VARCHAR) END AS lat_text,
         CASE WHEN json_type(doc, '$.iss_position.longitude') = 'VARCHAR' THEN json_extract_string(doc, '$.iss_position.longitude')
              ELSE CAST(json_extract(doc, '$.iss_position.longitude') AS VARCHAR) END AS lon_text
  FROM j WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
SELECT file_name, make_timestamp(CAST(json_extract(doc, '$.timestamp') AS BIGINT) * 1000000) AS event_ts,
       CAST(lat_text AS DOUBLE) AS latitude, CAST(lon_text AS DOUBLE) AS longitude, landed_at
FROM k
WHERE ts_type IN ('BIGINT', 'UBIGINT')
  AND lat_type IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') AND lon_type IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND regexp_matches(lat_text, '^[+-]?[0-9]+(\\.[0-9]+)?$') AND regexp_matches(lon_text, '^[+-]?[0-9]+(\\.[0-9]+)?$')
  AND CAST(lat_text AS DOUBLE) BETWEEN -90 AND 90 AND CAST(lon_text AS DOUBLE) BETWEEN -180 AND 180
"""

POSITION_JSON_INGEST_SQL = _VALID_POSITIONS_SQL

_DISTANCE = """2 * 6371 * atan2(sqrt(least(1.0, greatest(0.0, {a}))), sqrt(1 - least(1.0, greatest(0.0, {a}))))"""
_A = ("pow(sin(radians(g.latitude - v.latitude) / 2), 2) + cos(radians(v.latitude)) * cos(radians(g.latitude)) "
      "* pow(sin(radians(g.longitude - v.longitude) / 2), 2)")

NEAREST_PLACE_SQL = f"""
WITH v AS ({_VALID_POSITIONS_SQL}),
d AS (SELECT v.file_name, g.country, g.name, g.continent, {_DISTANCE.format(a=_A)} AS km
      FROM v, geo_places g),
b AS (SELECT file_name, arg_min(country, (km, country)) AS country, min(km) AS km
      FROM d WHERE km < 9999 GROUP BY file_name)
SELECT v.file_name, v.event_ts, v.latitude, v.longitude, b.country AS place_country, g.name AS place_name,
       g.continent, b.km AS distance_km
FROM v LEFT JOIN b ON v.file_name = b.file_name LEFT JOIN geo_places g ON g.country = b.country
"""

POSITION_ROUTING_SQL = f"""
SELECT file_name, continent, 'continent_' || continent AS route, 'ISS is closest to ' || continent AS message
FROM ({NEAREST_PLACE_SQL}) WHERE place_country IS NOT NULL
"""

LATEST_POSITION_SQL = f"""
SELECT file_name, event_ts, latitude, longitude FROM ({_VALID_POSITIONS_SQL})
ORDER BY event_ts DESC, landed_at DESC, file_name DESC LIMIT 1
"""

DISTINCT_CONTINENTS_SQL = "SELECT DISTINCT continent FROM geo_places"

JSON_ROUNDTRIP_SQL = NEAREST_PLACE_SQL

CLOSEST_APPROACHES_SQL = f"""
WITH v AS ({_VALID_POSITIONS_SQL}),
d AS (SELECT g.country, v.file_name, v.event_ts, v.latitude, v.longitude, {_DISTANCE.format(a=_A)} AS distance_km
      FROM v, geo_places g),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY country ORDER BY distance_km, event_ts, file_name) = 1)
SELECT g.country, g.name, g.continent, b.* EXCLUDE (country) FROM geo_places g LEFT JOIN b ON g.country = b.country
"""
