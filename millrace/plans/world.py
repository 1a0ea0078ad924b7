"""World population reports: language speakers, city shares and ranks, largest cities.

Cities join their country by exact, case-sensitive code; cities whose code
matches no country drop out. A city's share of its country's population is
the ratio rounded half away from zero to 3 decimals and then multiplied by
100 (400 of 1,200 gives 33.300), computed in exact integer arithmetic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import round_ratio_half_away, share_percent
from millrace.operators.history import as_of
from millrace.operators.history_store import run_snapshots
from millrace.operators.ranking import rank_in_group, top_per_group
from millrace.session import shared_dir
from millrace.sources.sinks import publish_view, write_table
from millrace.sources.tables import read_table

CITY_CHECKED = ["perc_of_country_pop", "city_rank_in_country"]
CITY_COLUMNS = ["city_id", "id", "country_name", "city_name", "perc_of_country_pop", "city_rank_in_country"]


def language_speakers(countries: DataFrame, languages: DataFrame) -> DataFrame:
    """People speaking each language: sum of population * percentage / 100, rounded, descending."""
    joined = languages.join(
        countries.select(F.col("code").alias("countrycode"), "population"), "countrycode", "inner")
    speakers = F.col("population").cast("decimal(20,0)") * F.col("percentage")
    return (
        joined.groupBy("language")
        .agg(F.sum(speakers).alias("_s"))
        .select("language", F.round(F.col("_s") / F.lit(100), 0).cast("long").alias("amount"))
        .orderBy(F.col("amount").desc())
    )


def language_share(countries: DataFrame, languages: DataFrame) -> DataFrame:
    """People speaking each language on each continent, with their share of the continent's population."""
    people = countries.groupBy("continent").agg(F.sum("population").alias("people"))
    # Tenths of a percent of a person, so that sums are exact integers.
    speakers = (F.col("population") * (F.col("percentage") * 10).cast("long")).alias("speakers")
    spoken = (
        languages.join(countries.select(F.col("code").alias("countrycode"), "continent", "population"), "countrycode")
        .select("continent", "language", speakers)
        .groupBy("continent", "language").agg(F.sum("speakers").alias("speakers"))
    )
    return spoken.join(people, "continent").select(
        "continent", "language",
        round_ratio_half_away(F.col("speakers"), F.lit(1000), 0).alias("amount"),
        share_percent(F.col("speakers"), F.col("people") * 1000).alias("perc_of_continent_pop"))


def city_population(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Each city's share of its country's population and its rank by population in that country."""
    joined = cities.select(
        F.col("id").alias("city_id"), F.col("name").alias("city_name"), "countrycode",
        F.col("population").alias("city_pop"),
    ).join(
        countries.select(F.col("code").alias("countrycode"), F.col("name").alias("country_name"),
                         F.col("population").alias("country_pop")),
        "countrycode", "inner",
    )
    shaped = joined.select(
        "city_id",
        F.concat(F.col("country_name"), F.lit("|"), F.col("city_name")).alias("id"),
        "country_name", "city_name", "city_pop",
        share_percent(F.col("city_pop"), F.col("country_pop")).alias("perc_of_country_pop"),
    )
    ranked = rank_in_group(shaped, ["country_name"], "city_pop", "city_rank_in_country")
    return ranked.select(*CITY_COLUMNS, "city_pop")


def largest_city_per_country(city_pop: DataFrame) -> DataFrame:
    """The most populous city of each country name; all cities tied for first are kept."""
    return top_per_group(city_pop, ["country_name"], "city_pop").select("city_id", "country_name", "city_name")


def city_history(spark: SparkSession, runs: list[tuple[str, DataFrame, DataFrame]], out_dir: str,
                 close_missing: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type-2 history of share and rank per city id over snapshot runs of (instant, cities, countries).

    Unique key ``id`` (country|city); checked columns share and rank.
    Returns (history, ids skipped for repeating).
    """
    sources = [
        (at, city_population(cities, countries).select(
            "id", "country_name", "city_name", *CITY_CHECKED))
        for at, cities, countries in runs
    ]
    return run_snapshots(spark, sources, "id", CITY_CHECKED, out_dir, close_missing)


def city_history_as_of(history: DataFrame, at: str) -> DataFrame:
    return as_of(history, at).select("id", "country_name", "city_name", *CITY_CHECKED, "valid_from")


# Jobs over a folder of input tables.

def language_speakers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the result as the view ``language_speakers`` and returns it."""
    df = language_speakers(read_table(spark, base_dir, "world_country"),
                           read_table(spark, base_dir, "world_language"))
    return publish_view(df, "language_speakers")


def _city_population(spark, base_dir):
    return city_population(read_table(spark, base_dir, "world_city"), read_table(spark, base_dir, "world_country"))


def city_population_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the result as a table folder replaced on rerun, and returns the stored rows."""
    path = os.path.join(out_dir, "city_population") if out_dir else shared_dir(spark, "city_population")
    write_table(_city_population(spark, base_dir).select(*CITY_COLUMNS), path)
    return spark.read.parquet(path)


def largest_city_per_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_city_per_country(_city_population(spark, base_dir))


def language_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_share(read_table(spark, base_dir, "world_country"), read_table(spark, base_dir, "world_language"))


# Reference SQL (DuckDB).

LANGUAGE_SPEAKERS_SQL = """
SELECT l.language, CAST(round(sum(CAST(c.population AS DECIMAL(38,1)) * l.percentage) / 100, 0) AS BIGINT) AS amount
FROM world_language l JOIN world_country c ON l.countrycode = c.code
GROUP BY l.language
"""

CITY_POPULATION_SQL = """
WITH j AS (
  SELECT ci.id AS city_id, co.name || '|' || ci.name AS id, co.name AS country_name, ci.name AS city_name,
         ci.population AS city_pop, co.population AS country_pop
  FROM world_city ci JOIN world_country co ON ci.countrycode = co.code)
SELECT city_id, id, country_name, city_name,
       CASE WHEN country_pop = 0 THEN NULL
            ELSE CAST(round(CAST(city_pop AS DECIMAL(38,0)) / CAST(country_pop AS DECIMAL(38,0)), 3) * 100 AS DECIMAL(24,3)) END
         AS perc_of_country_pop,
       CAST(rank() OVER (PARTITION BY country_name ORDER BY city_pop DESC) AS INT) AS city_rank_in_country
FROM j
"""

LARGEST_CITY_PER_COUNTRY_SQL = f"""
SELECT city_id, country_name, city_name FROM ({CITY_POPULATION_SQL}) WHERE city_rank_in_country = 1
"""

LANGUAGE_SHARE_SQL = """
WITH p AS (SELECT continent, sum(population) AS people FROM world_country GROUP BY continent),
s AS (SELECT c.continent, l.language, CAST(sum(c.population * l.percentage * 10) AS HUGEINT) AS speakers
      FROM world_language l JOIN world_country c ON l.countrycode = c.code GROUP BY ALL)
SELECT s.continent, s.language, CAST((speakers + 500) // 1000 AS BIGINT) AS amount,
       CASE WHEN people > 0 THEN CAST((2 * speakers + people) // (2 * people) AS DECIMAL(20,0)) * 0.1 END
         AS perc_of_continent_pop
FROM s JOIN p ON s.continent = p.continent
"""
