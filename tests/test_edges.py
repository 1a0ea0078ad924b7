"""Inputs at the edges: infinities, replaced tables, spellings of numbers, many versions, several files."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from millrace.operators.quantiles import exact_quantiles
from millrace.plans import dimensional, phones
from millrace.sources.positions import parse_positions


def test_quantiles_with_infinities(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") < 6000, -math.inf).when(F.col("id") >= 15_000, math.inf)
        .otherwise(F.col("id").cast("double")).alias("x"))
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.9])["x"] == [-math.inf, 9999.5, math.inf]


def test_a_replaced_table_gives_its_new_rows(spark, sf0001, scratch):
    specs = spark.read.parquet(os.path.join(sf0001, "phone_specs.parquet"))
    path = os.path.join(scratch, "phone_specs.parquet")
    specs.write.parquet(path)
    before = phones.phone_specs_clean_job(spark, scratch).count()
    specs.where("row_no <= 40").write.mode("overwrite").parquet(path)
    assert 0 < phones.phone_specs_clean_job(spark, scratch).count() <= 40 < before


def test_coordinates_keep_their_spelling(spark):
    # Payloads made up for the test.
    text = '{"timestamp": 1, "iss_position": {"latitude": %s, "longitude": "1"}}'
    spellings = {"0.0001": 0.0001, '"0.0001"': 0.0001, "-0.00002": -0.00002, '"1E-4"': None, "1e-4": None, '"1.5\\n"': None}
    feed = spark.createDataFrame([(s, text % s) for s in spellings], "spelling string, payload string")
    assert {r.spelling: r.latitude for r in parse_positions(feed).collect()} == spellings


def test_a_customer_with_many_card_versions(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    customers = spark.createDataFrame(
        [(c, "A", "B", "C", "1", start) for c in (1, 2)],
        "customerid long, firstname string, lastname string, country string, creditcard string, created_at timestamp_ntz")
    updates = spark.range(1, 5001).select(
        F.col("id").alias("update_id"), F.lit(1).cast("long").alias("customerid"),
        F.col("id").cast("string").alias("creditcard"),
        F.timestamp_add("MINUTE", F.col("id"), F.lit(start).cast("timestamp_ntz")).alias("updated_at"))
    few = dimensional.load_dim_customer(spark, customers, updates.where("update_id < 100"), os.path.join(scratch, "few"))
    dim = dimensional.load_dim_customer(spark, customers, updates, os.path.join(scratch, "all"))
    # The first correction repeats the card that the customer began with.
    assert dim.count() == dim.select("customer_key").distinct().count() == 5002
    keys = ["customer_key", "customerid", "valid_from"]
    assert few.select(keys).exceptAll(dim.select(keys)).count() == 0
