"""Product sales by region: a star of order-line facts, customers and products.

Both dimensions are written first. Each has an unknown member, which takes
the facts whose customer or product is missing, so that no line gets lost and
no foreign key is NULL. Keys are the source's keys as text, since any number
might be one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import shared_dir
from millrace.sources.tables import read_table

UNKNOWN_KEY = "unknown"
UNKNOWN_TEXT = "Unknown"
UNKNOWN_DATE = "1900-01-01"


def _or_unknown(value: Column, unknown: str = UNKNOWN_TEXT) -> Column:
    return F.coalesce(value, F.lit(unknown))


def _with_unknown_member(members: DataFrame) -> DataFrame:
    """A dimension of a key and one text, with the unknown member added."""
    key, text = members.columns
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).alias(key), F.lit(UNKNOWN_TEXT).alias(text))
    return members.unionByName(unknown)


def customer_regions(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """The customer dimension: customer_key and the region of the customer's nation."""
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    return _with_unknown_member(customers.join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("c_custkey").cast("string").alias("customer_key"), _or_unknown(F.col("r_name")).alias("region")))


def product_types(parts: DataFrame) -> DataFrame:
    """The product dimension: product_key and the product's type."""
    return _with_unknown_member(parts.select(
        F.col("p_partkey").cast("string").alias("product_key"), _or_unknown(F.col("p_type")).alias("product_type")))


def order_line_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact per distinct order line, with keys that all stand in the stored dimensions.

    An order's customer is looked up before its lines are joined, as there
    are fewer orders than lines.
    """
    buyers = orders.withColumn("customer_key", F.col("o_custkey").cast("string")).join(
        customers.select("customer_key", F.col("customer_key").alias("known_customer")), "customer_key", "left")
    buyers = buyers.select("o_orderkey", F.to_date("o_orderdate").alias("order_date"), "known_customer")
    known = products.select("product_key", F.col("product_key").alias("known_product"))
    return (
        lines.distinct().withColumn("product_key", F.col("l_partkey").cast("string"))
        .join(buyers, F.col("l_orderkey") == F.col("o_orderkey"), "left").join(known, "product_key", "left")
        .select(F.coalesce("order_date", F.lit(UNKNOWN_DATE).cast("date")).alias("order_date"),
                _or_unknown(F.col("known_customer"), UNKNOWN_KEY).alias("customer_key"),
                _or_unknown(F.col("known_product"), UNKNOWN_KEY).alias("product_key"),
                F.col("l_quantity").alias("quantity"),
                (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("netamount")))


def sales_by_region(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity and net amount per month, region and product type.

    Facts are summed per product and customer region in two steps, so that
    the unknown members reach each join as few rows.
    """
    def sums(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("line_count", "quantity", "netamount")))

    counted = facts.select(
        F.trunc("order_date", "month").alias("month"), "customer_key", "product_key", F.lit(1).cast("long").alias("line_count"),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("quantity", "netamount")))
    per_region = sums(sums(counted, "month", "customer_key", "product_key").join(customers, "customer_key"),
                      "month", "region", "product_key")
    return sums(per_region.join(products, "product_key"), "month", "region", "product_type")


def sales_by_region_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the dimensions, then the facts keyed to them, and reports from the stored tables."""
    out = out_dir or shared_dir(spark, "product-star")

    def load(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out, name)
        table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    source = lambda name: read_table(spark, base_dir, name)
    customers = load(customer_regions(source("customer"), source("nation"), source("region")), "dim_customer")
    products = load(product_types(source("part")), "dim_product")
    facts = load(order_line_facts(source("lineitem"), source("orders"), customers, products), "fact_order_line")
    return sales_by_region(facts, customers, products)


# Reference SQL (DuckDB).

SALES_BY_REGION_SQL = """
SELECT coalesce(CAST(date_trunc('month', o_orderdate) AS DATE), DATE '1900-01-01') AS month,
       coalesce(r_name, 'Unknown') AS region, coalesce(p_type, 'Unknown') AS product_type, count(*) AS line_count,
       coalesce(sum(l_quantity), 0) AS quantity, coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS netamount
FROM (SELECT DISTINCT * FROM lineitem)
LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
LEFT JOIN part ON p_partkey = l_partkey
GROUP BY ALL
"""
