from decimal import Decimal

from millrace.operators.history import as_of, scd2_apply
from millrace.plans import world
from tests.oracle import assert_matches_sql


def test_language_speakers_matches_sql(spark, sf001):
    df = world.language_speakers_job(spark, sf001)
    assert_matches_sql(df, world.LANGUAGE_SPEAKERS_SQL, sf001)
    amounts = [r.amount for r in df.collect()]
    assert amounts == sorted(amounts, reverse=True)


def test_city_population_matches_sql(spark, sf001, scratch):
    assert_matches_sql(world.city_population_job(spark, sf001, scratch), world.CITY_POPULATION_SQL, sf001)


def test_largest_city_matches_sql(spark, sf001):
    assert_matches_sql(world.largest_city_per_country_job(spark, sf001), world.LARGEST_CITY_PER_COUNTRY_SQL, sf001)


def test_share_and_rank_example(spark):
    cities = spark.createDataFrame(
        [(1, "A", "XX", 400), (2, "B", "XX", 400), (3, "C", "XX", 100), (4, "D", "ZZ", 5), (5, "E", "xx", 9)],
        "id long, name string, countrycode string, population long")
    countries = spark.createDataFrame([("XX", "Land", 1200), ("ZZ", "Zero", 0)], "code string, name string, population long")
    rows = {r.city_id: r for r in world.city_population(cities, countries).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert [rows[i].perc_of_country_pop for i in (1, 2, 3)] == [Decimal("33.300"), Decimal("33.300"), Decimal("8.300")]
    assert [rows[i].city_rank_in_country for i in (1, 2, 3)] == [1, 1, 3]
    assert rows[4].perc_of_country_pop is None
    top = sorted(r.city_id for r in world.largest_city_per_country(world.city_population(cities, countries)).collect())
    assert top == [1, 2, 4]


def _source(spark, rows):
    return spark.createDataFrame(rows, "id string, v long, other string")


def test_history_runs(spark):
    t1, t2 = "2024-01-01 00:00:00", "2024-02-01 00:00:00"
    s1 = _source(spark, [("A", 10, "x"), ("B", 5, "x"), ("D", 1, "x")])
    s2 = _source(spark, [("A", 12, "x"), ("C", 7, "x"), ("D", 1, "y")])
    h1, _ = scd2_apply(None, s1, t1, "id", ["v"])
    h2, _ = scd2_apply(h1, s2, t2, "id", ["v"])
    rows = sorted((r.id, r.v, str(r.valid_from), str(r.valid_to)) for r in h2.collect())
    assert rows == [
        ("A", 10, "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
        ("A", 12, "2024-02-01 00:00:00", "None"),
        ("B", 5, "2024-01-01 00:00:00", "None"),
        ("C", 7, "2024-02-01 00:00:00", "None"),
        ("D", 1, "2024-01-01 00:00:00", "None"),
    ]
    assert [r.v for r in as_of(h2, t2).where("id = 'A'").collect()] == [12]
    again, _ = scd2_apply(h2, s2, "2024-03-01 00:00:00", "id", ["v"])
    assert again.count() == h2.count()
    hard, _ = scd2_apply(h1, s2, t2, "id", ["v"], close_missing=True)
    b = [(str(r.valid_to)) for r in hard.where("id = 'B'").collect()]
    assert b == ["2024-02-01 00:00:00"]
    assert h2.groupBy("id").agg({"valid_to": "count"}).count() == 4


def test_history_skips_repeated_keys(spark):
    t1, t2 = "2024-01-01 00:00:00", "2024-02-01 00:00:00"
    h1, _ = scd2_apply(None, _source(spark, [("A", 1, "x")]), t1, "id", ["v"])
    h2, skipped = scd2_apply(h1, _source(spark, [("A", 2, "x"), ("A", 3, "x"), ("B", 1, "x"), ("B", 1, "x")]),
                             t2, "id", ["v"], close_missing=True)
    assert sorted(r.id for r in skipped.collect()) == ["A", "B"]
    assert [(r.id, r.v, r.valid_to) for r in h2.collect()] == [("A", 1, None)]


def test_city_history_by_value(spark, scratch):
    countries = spark.createDataFrame([("XX", "Land", 1000)], "code string, name string, population long")
    cities = lambda *rows: spark.createDataFrame([(i, f"C{i}", "XX", n) for i, n in rows],
                                                 "id long, name string, countrycode string, population long")
    t1, t2, t3 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"
    runs = [(t1, cities((1, 500), (2, 300)), countries), (t2, cities((1, 500), (2, 300), (3, 400)), countries),
            (t3, cities((1, 500), (3, 200)), countries)]
    soft, hard = (world.city_history(spark, runs, f"{scratch}/{close}", close)[0] for close in (False, True))
    rows = lambda df: sorted((int(r.city_name[1:]), str(r.perc_of_country_pop), r.city_rank_in_country, str(r.valid_from), str(r.valid_to))
                             for r in df.collect())
    first = [(1, "50.000", 1, t1, "None"), (2, "30.000", 2, t1, t2)]
    last = [(3, "20.000", 2, t3, "None"), (3, "40.000", 2, t2, t3)]
    assert rows(soft) == [*first, (2, "30.000", 3, t2, "None"), *last]
    assert rows(hard) == [*first, (2, "30.000", 3, t2, t3), *last]
    at = world.city_history_as_of(soft, "2024-02-15 00:00:00").collect()
    assert sorted((int(r.city_name[1:]), r.city_rank_in_country) for r in at) == [(1, 1), (2, 3), (3, 2)]
