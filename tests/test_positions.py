import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators.nearest import nearest_place
from millrace.plans import positions as pos
from millrace.sources.positions import ingest_positions, parse_positions
from millrace.sources.sinks import append_table
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    ("position_json_ingest", lambda s, b: pos.position_json_ingest_job(s, b, None), pos.POSITION_JSON_INGEST_SQL),
    ("nearest_place", pos.nearest_place_job, pos.NEAREST_PLACE_SQL),
    ("position_routing", lambda s, b: pos.position_routing_job(s, b, None), pos.POSITION_ROUTING_SQL),
    ("latest_position", pos.latest_position_job, pos.LATEST_POSITION_SQL),
    ("distinct_continents", pos.distinct_continents_job, pos.DISTINCT_CONTINENTS_SQL),
    ("json_roundtrip", lambda s, b: pos.json_roundtrip_job(s, b, None), pos.JSON_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_position_job_matches_sql(spark, folder, name, job, reference):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, base), reference, base, digits=6)


def test_payload_rules(spark):
    # Payloads made up for the test.
    payloads = [
        ("a", '{"message": "success", "timestamp": 10, "iss_position": {"latitude": "1.5", "longitude": "-2"}}'),
        ("b", '{"iss_position": {"longitude": 3.25, "latitude": -4}, "timestamp": 11}'),
        ("c", '{"timestamp": "12", "iss_position": {"latitude": "1", "longitude": "2"}}'),
        ("d", '{"timestamp": 13, "iss_position": {"latitude": "91", "longitude": "2"}}'),
        ("e", '{"timestamp": 14, "iss_position": {"latitude": "n/a", "longitude": "2"}}'),
        ("f", '{"timestamp": 15, "iss_position": {"latitude": "1"'),
        ("g", '{"message": "error"}'),
        ("h", '{"timestamp": 16.5, "iss_position": {"latitude": "1", "longitude": "2"}}'),
        ("i", '[{"timestamp": 17}]'),
        ("j", '{"timestamp": 18, "iss_position": {"latitude": "", "longitude": "2"}}'),
        ("k", '\n {"timestamp": 19, "iss_position": {"latitude": "1", "longitude": "2"}}\r\n'),
        ("l", '{"timestamp": 20, "iss_position": {"latitude": "1", "longitude": "2"}} {"x": 1}'),
        ("m", '{"timestamp": 21, "iss_position": {"latitude": "1", "longitude": "2"}}, {"x": 1}'),
        ("n", '{"timestamp": 22, "iss_position": {"latitude": "1", "longitude": "2"}}], [{"x": 1}'),
        ("o", '{"timestamp": 23, "iss_position": {"latitude": "1", "longitude": "2"}}}, {"x": {"y": 1}'),
    ]
    feed = spark.createDataFrame(payloads, "file_name string, payload string").withColumn(
        "landed_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    valid, rejected = ingest_positions(feed)
    got = {r.file_name: (str(r.event_ts), r.latitude, r.longitude) for r in valid.collect()}
    assert got == {"a": ("1970-01-01 00:00:10", 1.5, -2.0), "b": ("1970-01-01 00:00:11", -4.0, 3.25),
                   "k": ("1970-01-01 00:00:19", 1.0, 2.0)}
    assert sorted(r.file_name for r in rejected.collect()) == list("cdefghijlmno")


def _places(spark, rows):
    return spark.createDataFrame(rows, "country string, latitude double, longitude double, name string, continent string")


def test_nearest_distance_tie_and_cap(spark):
    points = spark.createDataFrame(
        [("p", None, 0.0, 0.0), ("q", None, 0.0, -100.0)],
        "file_name string, event_ts timestamp_ntz, latitude double, longitude double")
    places = _places(spark, [("ZZ", 0.0, 1.0, "East", "X"), ("AA", 0.0, -1.0, "West", "Y"), ("MM", 0.0, 90.0, "Far", "Z")])
    for limit in (None, 1):
        rows = {r.file_name: r for r in pos.nearest_places(points, places, max_inline=limit).collect()}
        assert rows["p"].place_country == "AA"
        assert rows["p"].distance_km == pytest.approx(111.195, abs=1e-3)
        assert rows["q"].place_country is None and rows["q"].distance_km is None


def test_cells_match_inline_for_countries(spark, sf001):
    valid, _ = ingest_positions(pos._feed(spark, sf001))
    places = pos._places(spark, sf001)
    inline = sorted(tuple(r) for r in pos.nearest_places(valid, places).collect())
    cells = sorted(tuple(r) for r in pos.nearest_places(valid, places, max_inline=7).collect())
    assert [r[:-1] for r in inline] == [r[:-1] for r in cells]
    for a, b in zip(inline, cells):
        assert (a[-1] is None and b[-1] is None) or abs(a[-1] - b[-1]) < 1e-6


def test_routes_folders(spark, sf001, scratch):
    routes = pos.route_positions(pos.nearest_place_job(spark, sf001))
    path = pos.write_routes(routes, os.path.join(scratch, "routes"))
    for cont in [r.continent for r in routes.select("continent").distinct().collect()]:
        part = spark.read.parquet(os.path.join(path, f"continent={cont}"))
        assert part.count() == routes.where(F.col("continent") == cont).count()


def test_cells_equal_the_full_comparison(spark):
    rng = np.random.default_rng(5)
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, 900))), rng.uniform(-180, 180, 900)
    # A dense town, places at the poles and on both sides of 180 degrees, and repeated spots.
    lat = np.concatenate([lat, 48 + rng.normal(0, 0.01, 900), [90, -90, 0, 89.9, 0, 0]])
    lon = np.concatenate([lon, 11 + rng.normal(0, 0.01, 900), [0, 77, 180, 10, 179.99, -179.99]])
    places = _places(spark, [(f"{(i * 7919) % len(lat):05d}", float(a), float(b), f"N{i}", "X") for i, (a, b) in enumerate(zip(lat, lon))])
    spots = [(90.0, 5.0), (-90.0, -5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.994), (48.0, 11.0), (-48.0, -169.0), (None, 1.0)]
    spots += [(float(a), float(b)) for a, b in zip(np.degrees(np.arcsin(rng.uniform(-1, 1, 300))), rng.uniform(-180, 180, 300))]
    points = spark.createDataFrame([(f"p{i}", None, a, b) for i, (a, b) in enumerate(spots + spots[:9])],
                                   "file_name string, event_ts timestamp_ntz, latitude double, longitude double")
    for max_km in (9999.0, 150.0):
        full, cells = ({r.file_name: r for r in nearest_place(points, places, max_km=max_km, max_inline=limit).collect()}
                       for limit in (10_000, 100))
        assert full.keys() == cells.keys()
        for name, row in full.items():
            assert cells[name]._key == row._key
            assert row._key is None or cells[name].distance_km == pytest.approx(row.distance_km, abs=1e-6)


def test_batches_are_appended_in_the_types_of_the_table(spark, scratch):
    places = _places(spark, [("AA", 10.0, 20.0, "Here", "X"), ("BB", 0.0, -1.0, "There", "Y")])
    table, first, second = (os.path.join(scratch, name) for name in ("table", "first", "second"))
    spark.createDataFrame([("1717200000, 10.00000049, 20.0000005",), ("1717200001, 1.0E-7, -1.05",)], "value string").write.text(first)
    spark.createDataFrame([("1717200002, 0.0, 179.0",), ("1717200002, 0.0, 179.0",)], "value string").write.text(second)
    rows = pos.append_positions(spark, first, places, table).orderBy("event_ts").collect()
    assert [tuple(map(str, r))[:6] for r in rows] == [
        ("Here", "X", "0.0", "10.000000", "20.000001", "2024-06-01 00:00:00"),
        ("There", "Y", "5.6", "0.000000", "-1.050000", "2024-06-01 00:00:01")]
    before = {name: os.stat(os.path.join(table, name)).st_mtime_ns for name in os.listdir(table) if name.startswith("part")}
    rows = pos.append_positions(spark, second, places, table)
    assert rows.where("country IS NULL AND distance IS NULL AND iss_longitude = 179").count() == 2
    assert rows.count() == 4 and rows.where("processed_at IS NULL").count() == 0
    assert before.items() <= {name: os.stat(os.path.join(table, name)).st_mtime_ns for name in os.listdir(table)}.items()


def test_append_casts_by_name_or_fails(spark, scratch):
    path = os.path.join(scratch, "table")
    append_table(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    assert append_table(spark.createDataFrame([(7, 2)], "b long, a long"), path).where("a = 2 AND b = '7'").count() == 1
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(7,)], "b long"), path)
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        append_table(spark.createDataFrame([("y", 1 << 40)], "b string, a long"), path)
    assert spark.read.parquet(path).count() == 2


def test_payloads_are_parsed_once_for_all_checks(spark):
    feed = spark.range(3).select(F.col("id").cast("string").alias("file_name"), F.current_timestamp().cast("timestamp_ntz").alias("landed_at"),
                                 F.concat(F.lit("{"), "id", F.lit("}")).alias("payload"))
    plan = parse_positions(feed).where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"v":') == 1
