"""Rows that the reports' joins would silently drop, because their value has no partner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.catalog import declare_sources

#: Columns that reports join on: (child, parent), each as table.column.
RELATIONSHIPS = [
    ("shop_orders.customerid", "shop_customers.customerid"),
    ("card_updates.customerid", "shop_customers.customerid"),
    ("world_city.countrycode", "world_country.code"),
    ("world_language.countrycode", "world_country.code"),
    ("phone_specs.row_no", "phone_catalog.row_no"),
    ("phone_specs.phone_id", "phone_catalog.id"),
    ("phone_specs.price_range", "price_bands.range_id"),
]


def check_relationship(spark: SparkSession, child: str, parent: str) -> DataFrame:
    """One row of counts. Child rows are counted per value first, so a frequent value reaches the join as one row."""
    (table, column), (other, key) = child.split("."), parent.split(".")
    values = spark.table(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    partners = spark.table(other).select(F.col(key).alias("value"), F.lit(True).alias("found")).distinct()
    orphan = F.col("value").isNotNull() & F.col("found").isNull()
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("long")
    return values.join(partners, "value", "left").agg(
        total(F.lit(True)).alias("row_count"), total(F.col("value").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")


def relationship_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per relationship: its child rows, and those without a value or without a partner."""
    declare_sources(spark, base_dir, sorted({column.split(".")[0] for pair in RELATIONSHIPS for column in pair}))
    return reduce(DataFrame.unionByName, (check_relationship(spark, *pair) for pair in RELATIONSHIPS))


#: Reference SQL (DuckDB).
RELATIONSHIP_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS row_count, count(*) FILTER ({child} IS NULL) AS null_rows,
       count(*) FILTER ({child} IS NOT NULL AND {child} NOT IN (SELECT {parent} FROM {parent.split(".")[0]} WHERE {parent} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {child}) FILTER ({child} NOT IN (SELECT {parent} FROM {parent.split(".")[0]} WHERE {parent} IS NOT NULL)) AS orphan_keys
FROM {child.split(".")[0]}""" for child, parent in RELATIONSHIPS)
