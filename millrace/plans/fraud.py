"""Card-fraud reporting over a web store's orders and customers.

The store loses the net amount of every order paid with a card that fails
the Luhn checksum. ``fraud_orders`` attaches each order's buyer and card
validity, ``fraud_loss`` sums the loss per order date and buyer country, and
``fraud_amount_by_validity`` is the grouped sum before the fraud filter.

Scale notes. Orders repeat (exact copies share an ``orderid``) and one buyer
can place a large share of all orders. ``fraud_loss`` therefore removes
copies per ``orderid``, in parts whose number grows with the table, and
pre-aggregates per (buyer, date) before joining buyers, so the join sees at most one row per
buyer and day and a hot buyer never lands whole on one task. The buyer join
is planned by AQE, which broadcasts the buyer side only when its measured
size is under the broadcast threshold and otherwise sort-merges, splitting
skewed partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.cards import card_is_valid
from millrace.functions.numeric import share_percent
from millrace.operators.constraints import check_constraints, load_if_valid
from millrace.session import shared_dir
from millrace.sources.tables import read_table

# Net amounts keep the exact decimal type of a sum of decimal(12,2) values.
AMOUNT_SUM_TYPE = "decimal(22,2)"
# Parts that the orders of one input split are dealt into.
PARTS_PER_SPLIT = 4


def order_parts(orders: DataFrame) -> int:
    """Parts to deal orders into: they grow in number with the table, so that no task holds more of a larger one."""
    return max(orders.sparkSession.sparkContext.defaultParallelism, PARTS_PER_SPLIT * orders.rdd.getNumPartitions())


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per ``orderid``; copies of an order are identical, so any copy will do."""
    return (
        orders.select("orderid", "orderdate", "customerid", "netamount")
        .repartition(order_parts(orders), "orderid")
        .groupBy("orderid")
        .agg(
            F.any_value("orderdate").alias("orderdate"),
            F.any_value("customerid").alias("customerid"),
            F.any_value("netamount").alias("netamount"),
        )
    )


def card_validation(customers: DataFrame) -> DataFrame:
    """Each customer's stored card and whether it passes the checksum."""
    return customers.select(
        "customerid", "creditcard", card_is_valid(F.col("creditcard")).alias("isvalid")
    )


def fraud_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each distinct order joined to its buyer, with the buyer's card validity.

    Orders with a NULL or unknown buyer drop out (inner join).
    """
    buyers = customers.select(
        "customerid", "country", "creditcard",
        card_is_valid(F.col("creditcard")).alias("isvalid"),
    )
    return (
        distinct_orders(orders)
        .join(buyers, "customerid", "inner")
        .select("orderid", "orderdate", "netamount", "customerid", "country", "creditcard", "isvalid")
    )


def fraud_amount_by_validity(fraud_orders_df: DataFrame) -> DataFrame:
    """Net amount per (order date, country, card validity); NULLs form their own groups."""
    return (
        fraud_orders_df.groupBy("orderdate", "country", "isvalid")
        .agg(F.sum("netamount").cast(AMOUNT_SUM_TYPE).alias("netamount"))
    )


def loss_id(orderdate, country):
    """'YYYY-MM-DD|country', a NULL country written as empty text."""
    return F.concat(F.date_format(orderdate, "yyyy-MM-dd"), F.lit("|"), F.coalesce(country, F.lit("")))


def loss_from_daily(daily: DataFrame, buyers: DataFrame) -> DataFrame:
    """Loss per (date, country) from per-(buyer, date) sums and buyers with an ``isvalid`` flag."""
    invalid = buyers.where(F.col("isvalid") == F.lit(False)).select("customerid", "country")
    return (
        daily.join(invalid, "customerid", "inner")
        .groupBy("orderdate", "country")
        .agg(F.sum("netamount").cast(AMOUNT_SUM_TYPE).alias("netamount"))
        .select(loss_id(F.col("orderdate"), F.col("country")).alias("id"), "orderdate", "country", "netamount")
    )


def daily_buyer_amounts(orders: DataFrame) -> DataFrame:
    """Sum of distinct orders per (buyer, order date), NULL buyers dropped; dealt by buyer."""
    parts = order_parts(orders)
    return (
        distinct_orders(orders)
        .where(F.col("customerid").isNotNull())
        .repartition(parts, "customerid", "orderdate")
        .groupBy("customerid", "orderdate")
        .agg(F.sum("netamount").alias("netamount"))
        .repartition(parts, "customerid")
    )


def fraud_loss(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Net amount lost to invalid cards per order date and buyer country.

    A NULL card is not fraud. Countries group exactly as stored. Columns:
    id ('YYYY-MM-DD|country'), orderdate, country, netamount.
    """
    buyers = customers.select("customerid", "country", card_is_valid(F.col("creditcard")).alias("isvalid"))
    return loss_from_daily(daily_buyer_amounts(orders), buyers)


def fraud_loss_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Net amount lost to invalid cards per month and buyer country, with its share of all net amount there."""
    buyers = customers.select("customerid", "country", card_is_valid(F.col("creditcard")).alias("isvalid"))
    lost = F.col("isvalid") == F.lit(False)
    monthly = (
        daily_buyer_amounts(orders)
        .groupBy("customerid", F.trunc("orderdate", "month").cast("date").alias("month"))
        .agg(F.sum("netamount").alias("amount"))
        .join(buyers, "customerid")
        .groupBy("month", "country")
        .agg(F.sum(F.when(lost, F.col("amount"))).cast(AMOUNT_SUM_TYPE).alias("netamount"),
             F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("all_netamount"))
        .where(F.col("netamount").isNotNull())
    )
    return monthly.withColumn(
        "perc_of_netamount", share_percent(F.col("netamount") * 100, F.col("all_netamount") * 100))


def order_amount_quantiles_approx(fraud_orders_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate net-amount quartiles per buyer country with exact order counts.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so memory does not grow with the order count; its
    rank error is at most n / accuracy.
    """
    amount = F.col("netamount").cast("double")
    q = F.percentile_approx(amount, [0.25, 0.5, 0.75], accuracy)
    return (
        fraud_orders_df.groupBy("country")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
        .select("country", "order_count",
                F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


# Jobs over a folder of input tables.

def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders").select("orderid", "orderdate", "customerid", "netamount")


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_customers").select("customerid", "country", "creditcard")


def card_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_validation(_customers(spark, base_dir))


def fraud_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the result as the view ``fraud_orders`` and returns it."""
    df = fraud_orders(_orders(spark, base_dir), _customers(spark, base_dir))
    df.createOrReplaceTempView("fraud_orders")
    return spark.table("fraud_orders")


def fraud_loss_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the result as the view ``fraud_loss`` and returns it."""
    df = fraud_loss(_orders(spark, base_dir), _customers(spark, base_dir))
    df.createOrReplaceTempView("fraud_loss")
    return spark.table("fraud_loss")


def fraud_amount_by_validity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud_amount_by_validity(fraud_orders(_orders(spark, base_dir), _customers(spark, base_dir)))


def order_amount_quantiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_amount_quantiles_approx(fraud_orders(_orders(spark, base_dir), _customers(spark, base_dir)))


def fraud_loss_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud_loss_by_month(
        read_table(spark, base_dir, "shop_orders").select("orderid", "orderdate", "customerid", "netamount"),
        read_table(spark, base_dir, "shop_customers").select("customerid", "country", "creditcard"))


# Reference SQL (DuckDB) stating the results above over the raw tables.

CARD_VALIDITY_SQL = """
CASE WHEN creditcard IS NULL THEN NULL
     ELSE regexp_matches(regexp_replace(creditcard, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g'), '^[0-9]+$')
          AND list_sum(list_transform(
                range(1, length(regexp_replace(creditcard, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g')) + 1),
                lambda i: CASE WHEN i % 2 = 0
                     THEN (2 * ascii(substr(reverse(regexp_replace(creditcard, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g')), i, 1)) - 96)
                          - CASE WHEN 2 * (ascii(substr(reverse(regexp_replace(creditcard, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g')), i, 1)) - 48) > 9 THEN 9 ELSE 0 END
                     ELSE ascii(substr(reverse(regexp_replace(creditcard, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g')), i, 1)) - 48 END)) % 10 = 0
END
"""

CARD_VALIDATION_SQL = f"""
SELECT customerid, creditcard, {CARD_VALIDITY_SQL} AS isvalid FROM shop_customers
"""

FRAUD_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT orderid, orderdate, customerid, netamount FROM shop_orders),
     c AS (SELECT customerid, country, creditcard, {CARD_VALIDITY_SQL} AS isvalid FROM shop_customers)
SELECT o.orderid, o.orderdate, o.netamount, c.customerid, c.country, c.creditcard, c.isvalid
FROM o JOIN c ON o.customerid = c.customerid
"""

FRAUD_LOSS_SQL = f"""
WITH fo AS ({FRAUD_ORDERS_SQL})
SELECT strftime(orderdate, '%Y-%m-%d') || '|' || coalesce(country, '') AS id,
       orderdate, country, CAST(sum(netamount) AS DECIMAL(22,2)) AS netamount
FROM fo WHERE isvalid = false
GROUP BY orderdate, country
"""

FRAUD_AMOUNT_BY_VALIDITY_SQL = f"""
WITH fo AS ({FRAUD_ORDERS_SQL})
SELECT orderdate, country, isvalid, CAST(sum(netamount) AS DECIMAL(22,2)) AS netamount
FROM fo GROUP BY orderdate, country, isvalid
"""


# Order extract rules checked before loading.
ORDER_NOT_NULL = ["orderid", "orderdate", "netamount", "tax", "totalamount", "loaded_at"]
ORDER_UNIQUE = ["orderid"]


def orders_constraint_check_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks the order extract; loads it only if every rule passes. Returns the rule table."""
    orders = read_table(spark, base_dir, "shop_orders")
    found = check_constraints(orders, ORDER_NOT_NULL, ORDER_UNIQUE)
    checks = spark.createDataFrame(found.collect(), found.schema)  # one row per rule
    target = os.path.join(out_dir, "orders") if out_dir else shared_dir(spark, "orders_load")
    load_if_valid(orders, checks, target)
    return checks


ORDERS_CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    [f"SELECT 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations, "
     f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM shop_orders" for c in ORDER_NOT_NULL]
    + ["SELECT 'unique:orderid', count(*), count(*) = 0 FROM "
       "(SELECT orderid FROM shop_orders WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1)"]
)

FRAUD_LOSS_BY_MONTH_SQL = f"""
WITH fo AS ({FRAUD_ORDERS_SQL}),
m AS (SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, country,
             sum(netamount) FILTER (WHERE NOT isvalid) AS lost, sum(netamount) AS total
      FROM fo GROUP BY ALL HAVING count(*) FILTER (WHERE NOT isvalid) > 0)
SELECT month, country, CAST(lost AS DECIMAL(22,2)) AS netamount, CAST(total AS DECIMAL(22,2)) AS all_netamount,
       CASE WHEN total > 0 THEN CAST((CAST(lost * 100 AS HUGEINT) * 2000 + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.1 END AS perc_of_netamount
FROM m
"""
