"""Nearest place within a distance cap, for every point of a table.

A small place table (country centroids) is captured as constants, and every
batch of points computes its distance matrix in one vectorized step: no join,
no shuffle, and the same plan works on a stream. A place table over
``max_inline`` rows is searched through cubes within cubes around the Earth, so
that each point meets only places near it. Both ways give the same rows.

Ties on distance go to the smallest place key; points with no place within
the cap get NULL place columns.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.geo import EARTH_RADIUS_KM, haversine_km
from millrace.sources.sinks import stored

MAX_INLINE_PLACES = 1000

#: Each cube is halved this many times along each axis to get to the next smaller ones.
CELL_STEP = 2
#: Cubes are made smaller until none holds more places than this, or until they measure a few metres.
CELL_PLACES = 64
MAX_BITS = 20


def _place_struct(key: str, name: str, group: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.col("latitude").cast("double").alias("latitude"),
                    F.col("longitude").cast("double").alias("longitude"),
                    F.col(name).alias("name"), F.col(group).alias("group"))


_BEST_TYPE = "struct<d:double,key:string,name:string,group:string>"


def _with_inline_best(points: DataFrame, lat: str, lon: str, rows, max_km: float) -> DataFrame:
    """``points`` plus ``_best``, the nearest of a few known places.

    A vectorized (Arrow-batched) pandas UDF computes, per batch of points,
    the points x places distance matrix with numpy and takes the first
    minimum in key order. The place rows are captured as small constant
    arrays, sized by the ``max_inline`` check before they are collected.
    """
    keys = np.array([r["key"] for r in rows], dtype=object)
    labels = np.array([r["name"] for r in rows], dtype=object)
    groups = np.array([r["group"] for r in rows], dtype=object)
    plat = np.radians(np.array([float(r["latitude"]) for r in rows]))
    plon = np.radians(np.array([float(r["longitude"]) for r in rows]))
    radius2 = 2 * EARTH_RADIUS_KM

    @F.pandas_udf(_BEST_TYPE)
    def nearest_of(la: pd.Series, lo: pd.Series) -> pd.DataFrame:
        qlat = np.radians(la.to_numpy(dtype=float, na_value=np.nan))[:, None]
        qlon = np.radians(lo.to_numpy(dtype=float, na_value=np.nan))[:, None]
        a = np.sin((plat - qlat) / 2) ** 2 + np.cos(qlat) * np.cos(plat) * np.sin((plon - qlon) / 2) ** 2
        a = np.clip(a, 0.0, 1.0)
        d = radius2 * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a))
        d = np.where(d < max_km, d, np.inf)
        d = np.where(np.isnan(d), np.inf, d)
        idx = np.argmin(d, axis=1)
        best = d[np.arange(len(idx)), idx]
        found = np.isfinite(best)
        return pd.DataFrame({
            "d": np.where(found, best, np.nan),
            "key": np.where(found, keys[idx], None),
            "name": np.where(found, labels[idx], None),
            "group": np.where(found, groups[idx], None),
        })

    scored = points.withColumn("_raw", nearest_of(F.col(lat), F.col(lon)))
    return scored.select(*points.columns, F.when(F.col("_raw.key").isNotNull(), F.col("_raw")).alias("_best"))


def _unit(lat: str, lon: str) -> list[Column]:
    """The point on the unit sphere, so that neither poles nor the date line need care."""
    la, lo = F.radians(lat), F.radians(lon)
    return [(F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"), F.sin(la).alias("z")]


def _cell(bits: int) -> Column:
    """The cube that holds a point, of 2^bits along each axis."""
    at = [F.least(F.floor((F.col(axis) + 1) * (1 << bits) / 2), F.lit((1 << bits) - 1)).cast("long") for axis in "xyz"]
    return F.shiftleft(at[0], 42) + F.shiftleft(at[1], 21) + at[2]


def _to_centre(cell: Column, bits: int) -> Column:
    """Straight distance from a point to the centre of a cube."""
    at = (F.shiftright(cell, 42), F.shiftright(cell, 21) % (1 << 21), cell % (1 << 21))
    return F.sqrt(sum(((a.cast("double") + 0.5) * (2 / (1 << bits)) - 1 - F.col(axis)) ** 2 for a, axis in zip(at, "xyz")))


def _cell_bits(places: DataFrame) -> int:
    """Bits at which no cube holds over ``CELL_PLACES`` places, as far as bits reach."""
    bits = CELL_STEP
    while bits < MAX_BITS and places.groupBy(_cell(bits).alias("cell")).count().agg(F.max("count")).first()[0] > CELL_PLACES:
        bits += CELL_STEP
    return bits


def _nearest_by_cells(points: DataFrame, places: DataFrame, lat: str, lon: str, max_km: float) -> DataFrame:
    """The same as comparing each point with every place, over cubes within cubes.

    Each point first goes down to the closest cube that has places, and the
    nearest place there bounds its distance. It then visits all cubes within
    that distance, which hold every place that may be nearer. Of places at one
    spot, only the first key can win a tie, so each spot is kept once.
    """
    spots = places.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("latitude", "longitude").agg(
        F.min(F.struct("key", "name", "group")).alias("place"))
    spots = stored(spots.select("latitude", "longitude", "place", *_unit("latitude", "longitude")), "places")
    bits = _cell_bits(spots)
    levels = range(0, bits, CELL_STEP)
    inner = {at: spots.select(_cell(at).alias("cell"), _cell(at + CELL_STEP).alias("inner")).distinct()
             .groupBy("cell").agg(F.collect_list("inner").alias("inner")) for at in levels}
    leaves = spots.groupBy(_cell(bits).alias("cell")).agg(F.collect_list(
        F.struct("latitude", "longitude", "place")).alias("spots"))
    rows = stored(points.withColumn("_point", F.monotonically_increasing_id()), "points")
    start = rows.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        "_point", F.col(lat).alias("la"), F.col(lon).alias("lo"), *_unit(lat, lon), F.lit(0).cast("long").alias("cell"))

    def distances(seeking: DataFrame) -> DataFrame:
        near = seeking.join(leaves, "cell").select("_point", "la", "lo", "x", "y", "z", F.explode("spots").alias("spot"))
        return near.withColumn("d", haversine_km(F.col("la"), F.col("lo"), F.col("spot.latitude"), F.col("spot.longitude")))

    closest = start
    for at in levels:
        by_centre = F.array_min(F.transform("inner", lambda c: F.struct(_to_centre(c, at + CELL_STEP).alias("d"), c.alias("cell"))))
        closest = closest.join(inner[at], "cell").withColumn("cell", by_centre["cell"]).drop("inner")
    bound = distances(closest).groupBy("_point").agg(F.min("d").alias("d"), *(F.first(c).alias(c) for c in ("la", "lo", "x", "y", "z")))
    # The straight distance that belongs to the bound, with room for rounding.
    reach = 2 * F.sin(F.least(F.col("d") / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2))) + 1e-6
    within = stored(bound.withColumn("reach", reach).withColumn("cell", F.lit(0).cast("long")).drop("d"), "place-bounds")
    for at in levels:
        half_diagonal = math.sqrt(3) / (1 << (at + CELL_STEP))
        within = (within.join(inner[at], "cell").withColumn("cell", F.explode("inner")).drop("inner")
                  .where(_to_centre(F.col("cell"), at + CELL_STEP) <= F.col("reach") + half_diagonal))
    best = distances(within).where(F.col("d") < max_km).groupBy("_point").agg(
        F.min(F.struct("d", "spot.place.*")).alias("_best"))
    return rows.join(best, "_point", "left").drop("_point")


def nearest_place(points: DataFrame, places: DataFrame, lat: str = "latitude",
                  lon: str = "longitude", place_key: str = "country", place_name: str = "name",
                  place_group: str = "continent", max_km: float = 9999.0,
                  max_inline: int = MAX_INLINE_PLACES) -> DataFrame:
    """``points`` plus ``place_key``, ``place_name``, ``place_group`` of the nearest place and ``distance_km``.

    Output place columns are named ``place_country``, ``place_name`` and
    ``continent`` style by the caller; here they are ``_key``, ``_name``,
    ``_group`` and ``distance_km``.
    """
    shaped = places.select(_place_struct(place_key, place_name, place_group).alias("p")).select("p.*")
    count = shaped.count()
    if count > max_inline:
        scored = _nearest_by_cells(points, shaped, lat, lon, max_km)
    elif count:
        scored = _with_inline_best(points, lat, lon, shaped.orderBy("key").collect(), max_km)
    else:
        scored = points.withColumn("_best", F.lit(None).cast(_BEST_TYPE))
    return scored.select(
        *points.columns, F.col("_best.key").alias("_key"), F.col("_best.name").alias("_name"),
        F.col("_best.group").alias("_group"), F.col("_best.d").alias("distance_km"))


def nearest_row(points: DataFrame, rows: DataFrame, order: list[str], lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``points`` plus ``nearest``, the closest of many rows that have a latitude and a longitude, and ``distance_km``.

    Of equally close rows, the first in ``order`` counts. Points stay without
    a row if there is none.
    """
    placed = rows.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    shaped = placed.select("latitude", "longitude", F.struct(*order).alias("key"), F.lit("").alias("name"), F.struct("*").alias("group"))
    if placed.isEmpty():
        kind = placed.select(F.struct("*").alias("row")).schema["row"].dataType
        return points.select("*", F.lit(None).cast(kind).alias("nearest"), F.lit(None).cast("double").alias("distance_km"))
    found = _nearest_by_cells(points, shaped, lat, lon, math.inf)
    return found.select(*points.columns, F.col("_best.group").alias("nearest"), F.col("_best.d").alias("distance_km"))
