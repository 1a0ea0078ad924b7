"""One customer dimension for several source systems.

Each system is loaded by itself, in any order and as often as needed. The same
customer number in two systems means two customers, so a key belongs to the
system, the number and the start of the version, and is kept for good.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import ts_literal
from millrace.operators.keys import with_lasting_keys
from millrace.plans.dimensional import (DIM_CUSTOMER_LOAD_SQL, OPEN_END, UNKNOWN_CUSTOMER, UNKNOWN_KEY, UNKNOWN_START, UNKNOWN_TEXT,
                                        dim_customer, null_violations)
from millrace.session import shared_dir
from millrace.sources.releases import read_releases, release
from millrace.sources.sinks import stored
from millrace.sources.tables import read_table

NATURAL_KEY = ["source_system", "customerid", "valid_from"]
COLUMNS = ["customer_key", "source_system", "customerid", "name", "country", "card_status", "valid_from", "valid_to"]


def store_customers(customers: DataFrame, card_updates: DataFrame) -> DataFrame:
    """Customers of the web store, one row per version of their card."""
    versions, _ = dim_customer(customers.sparkSession, customers, card_updates)
    return versions.select("customerid", F.concat_ws(" ", "firstname", "lastname").alias("name"), "country", "card_status",
                           "valid_from", "valid_to")


def wholesale_customers(customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Customers of the wholesale system, which keeps neither cards nor history."""
    named = nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name")
    return customers.select("c_custkey", "c_name", "c_nationkey").join(named, "c_nationkey", "left").select(
        F.col("c_custkey").cast("long").alias("customerid"), F.coalesce("c_name", F.lit(UNKNOWN_TEXT)).alias("name"),
        F.coalesce("n_name", F.lit(UNKNOWN_TEXT)).alias("country"), F.lit("unknown").alias("card_status"),
        ts_literal(UNKNOWN_START).alias("valid_from"), ts_literal(OPEN_END).alias("valid_to"))


def load_customers(rows: DataFrame, source_system: str, path: str) -> None:
    """Replace one system's customers in the dimension at ``path``; a load with NULLs is refused and changes nothing."""
    rows = stored(rows.withColumn("source_system", F.lit(source_system)), "customers-checked")
    if bad := null_violations(rows):
        raise ValueError(f"load of {source_system} refused, NULLs in {bad}")
    keyed = with_lasting_keys(rows, NATURAL_KEY, "customer_key", os.path.join(path, "keys"), UNKNOWN_KEY + 1)
    release(keyed.select(*COLUMNS), os.path.join(path, "members"), source_system)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customers of all systems loaded so far, and the unknown member."""
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("long").alias("customer_key"), F.lit(UNKNOWN_TEXT).alias("source_system"),
        F.lit(UNKNOWN_CUSTOMER).cast("long").alias("customerid"), F.lit(UNKNOWN_TEXT).alias("name"),
        F.lit(UNKNOWN_TEXT).alias("country"), F.lit("unknown").alias("card_status"),
        ts_literal(UNKNOWN_START).alias("valid_from"), ts_literal(OPEN_END).alias("valid_to"))
    return read_releases(spark, os.path.join(path, "members")).select(*COLUMNS).unionByName(unknown)


def all_customers_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads both systems, one after the other, and returns the whole dimension."""
    path = out_dir or shared_dir(spark, "customers")
    table = lambda name: read_table(spark, base_dir, name)
    load_customers(wholesale_customers(table("customer"), table("nation")), "wholesale", path)
    load_customers(store_customers(table("shop_customers"), table("card_updates")), "store", path)
    return read_customers(spark, path)


#: Reference SQL (DuckDB) for all columns but the key, whose values are free.
ALL_CUSTOMERS_SQL = f"""
SELECT source_system, customerid, firstname || ' ' || lastname AS name, country, card_status, valid_from, valid_to
FROM ({DIM_CUSTOMER_LOAD_SQL}) WHERE customer_key <> 0
UNION ALL
SELECT 'wholesale', c_custkey, coalesce(c_name, 'Unknown'), coalesce(n_name, 'Unknown'), 'unknown',
       TIMESTAMP '{UNKNOWN_START}', TIMESTAMP '{OPEN_END}'
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
UNION ALL
SELECT 'Unknown', -1, 'Unknown', 'Unknown', 'unknown', TIMESTAMP '{UNKNOWN_START}', TIMESTAMP '{OPEN_END}'
"""
