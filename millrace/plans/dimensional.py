"""Customer card history and a star-schema load: customer dimension, order facts.

Load order and rules: the dimension is written before any fact load; the
dimension holds no NULLs and has an "unknown" member with key 0; every fact
has a customer key, pointing at the unknown member when its customer is
missing, unknown, or has no version covering the order date. Measures may
be NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.cards import card_is_valid, card_status
from millrace.operators.asof import with_latest_version
from millrace.plans.fraud import AMOUNT_SUM_TYPE, CARD_VALIDITY_SQL
from millrace.functions.time import ts_literal
from millrace.session import shared_dir
from millrace.sources.sinks import stored
from millrace.sources.tables import read_table

SOURCE_SYSTEM = "store"
UNKNOWN_TEXT = "Unknown"
UNKNOWN_KEY = 0
UNKNOWN_CUSTOMER = -1
OPEN_END = "9999-12-31 00:00:00"
UNKNOWN_START = "1900-01-01 00:00:00"

DIM_COLUMNS = ["customer_key", "source_system", "customerid", "firstname", "lastname", "country",
               "card_status", "valid_from", "valid_to"]
FACT_COLUMNS = ["orderid", "date_key", "customer_key", "customerid", "customer_valid_from",
                "netamount", "tax", "totalamount"]


def customer_card_history(customers: DataFrame, card_updates: DataFrame) -> DataFrame:
    """One row per version of each customer's card, with validity and validity interval.

    The first version starts at the customer's ``created_at``. Corrections of
    known customers strictly after that apply in (updated_at, update_id)
    order, only the highest update id counting at one instant; a correction
    to a different card (NULL-safe) starts a new version, an equal one
    changes nothing.
    """
    return _card_versions(customers, card_updates).drop("version_key")


def _card_versions(customers: DataFrame, card_updates: DataFrame) -> DataFrame:
    """The card history with a ``version_key`` taken from the row that began each version.

    Even keys come from customers and odd ones from corrections, so keys are
    unique, stay the same when later corrections arrive, and set no limit on
    the versions of a customer.
    """
    base = customers.select("customerid", "creditcard", F.col("created_at").alias("ts"),
                            (F.col("customerid") * 2 + 2).alias("version_key"))
    known = (
        card_updates.join(customers.select("customerid", "created_at"), "customerid", "inner")
        .where(F.col("updated_at") > F.col("created_at"))
        .groupBy("customerid", "updated_at")
        .agg(F.max_by("creditcard", "update_id").alias("creditcard"), F.max("update_id").alias("update_id"))
        .select("customerid", "creditcard", F.col("updated_at").alias("ts"),
                (F.col("update_id") * 2 + 1).alias("version_key"))
    )
    events = base.unionByName(known)
    w = Window.partitionBy("customerid").orderBy("ts")
    changes = events.withColumn("_prev", F.lag("creditcard").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    ).where(F.col("_first") | ~F.col("creditcard").eqNullSafe(F.col("_prev")))
    return changes.select(
        "customerid", "creditcard", card_is_valid(F.col("creditcard")).alias("isvalid"),
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(w).alias("valid_to"), "version_key",
    )


def unknown_member(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(UNKNOWN_KEY, SOURCE_SYSTEM, UNKNOWN_CUSTOMER, UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT, "unknown")],
        "customer_key long, source_system string, customerid long, firstname string, lastname string, "
        "country string, card_status string",
    ).select("*", ts_literal(UNKNOWN_START).alias("valid_from"), ts_literal(OPEN_END).alias("valid_to"))


def dim_customer(spark: SparkSession, customers: DataFrame, card_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer dimension: one row per card version, surrogate keys, no NULLs, an unknown member."""
    versions = _card_versions(customers.select("customerid", "creditcard", "created_at"), card_updates)
    people = customers.select(
        "customerid",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT)).alias(c) for c in ("firstname", "lastname", "country")])
    dim = versions.join(people, "customerid", "inner").select(
        F.col("version_key").alias("customer_key"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        "customerid", "firstname", "lastname", "country",
        card_status(F.col("creditcard")).alias("card_status"),
        "valid_from",
        F.coalesce(F.col("valid_to"), ts_literal(OPEN_END)).alias("valid_to"),
    )
    return dim, unknown_member(spark)


def null_violations(df: DataFrame) -> dict[str, int]:
    """Columns holding NULLs, with their counts."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return {c: row[c] for c in df.columns if row[c]}


def load_dim_customer(spark: SparkSession, customers: DataFrame, card_updates: DataFrame, path: str) -> DataFrame:
    """Write the dimension table at ``path``, refusing a load with NULLs or the unknown member's key.

    All rules are checked in one aggregate over the stored rows before
    anything is written; the unknown member is a fixed row without NULLs.
    """
    dim, unknown = dim_customer(spark, customers, card_updates)
    dim = stored(dim, "dim-customer-checked")
    columns = dim.columns
    checks = dim.agg(
        F.count_if(F.col("customer_key") == UNKNOWN_KEY).alias("_key_zero"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    ).first()
    if checks["_key_zero"]:
        raise ValueError(f"customer {UNKNOWN_CUSTOMER} is reserved for the unknown member")
    bad = {c: checks[c] for c in columns if checks[c]}
    if bad:
        raise ValueError(f"dimension load refused, NULLs in {bad}")
    dim.unionByName(unknown).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fact_orders(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """One fact per distinct order, keyed to the dimension version valid on the order date.

    The version is looked up once for each day on which a customer ordered.
    Orders without a customer skip the lookup, so they don't meet in one task.
    """
    distinct = orders.groupBy("orderid").agg(
        *[F.any_value(c).alias(c) for c in ("orderdate", "customerid", "netamount", "tax", "totalamount")])
    days = orders.where("customerid IS NOT NULL").select("customerid", "orderdate").distinct()
    versions = dim.where(F.col("customer_key") != UNKNOWN_KEY).select("customer_key", "customerid", "valid_from", "valid_to")
    valid = with_latest_version(days, versions, "customerid", "orderdate", "valid_from").where(
        F.col("orderdate").cast("timestamp_ntz") < F.col("version.valid_to"))
    known = distinct.where("customerid IS NOT NULL").join(valid, ["customerid", "orderdate"], "left")
    matched = known.unionByName(distinct.where("customerid IS NULL"), allowMissingColumns=True)
    found = F.col("version").isNotNull()
    return matched.select(
        "orderid",
        (F.year("orderdate") * 10000 + F.month("orderdate") * 100 + F.dayofmonth("orderdate")).cast("int").alias("date_key"),
        F.when(found, F.col("version.customer_key")).otherwise(F.lit(UNKNOWN_KEY)).cast("long").alias("customer_key"),
        F.when(found, F.col("customerid")).otherwise(F.lit(UNKNOWN_CUSTOMER)).cast("long").alias("customerid"),
        F.when(found, F.col("version.valid_from")).otherwise(ts_literal(UNKNOWN_START)).alias("customer_valid_from"),
        "netamount", "tax", "totalamount",
    )


def sales_by_card_status(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders and amounts per month, customer country and status of the card held on the order date.

    Facts are summed per customer version first, so that the many orders of
    the unknown member reach the join as one row a month.
    """
    amounts = ["netamount", "tax", "totalamount"]
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    per_version = facts.groupBy(F.trunc(day, "month").alias("month"), "customer_key").agg(
        F.count(F.lit(1)).alias("order_count"), *[F.sum(c).alias(c) for c in amounts])
    return (
        per_version.join(dim.select("customer_key", "country", "card_status"), "customer_key")
        .groupBy("month", "country", "card_status")
        .agg(F.sum("order_count").alias("order_count"),
             *[F.sum(c).cast(AMOUNT_SUM_TYPE).alias(c) for c in amounts])
    )


# Jobs over a folder of input tables.

def _customers(spark, base_dir):
    return read_table(spark, base_dir, "shop_customers")


def _updates(spark, base_dir):
    return read_table(spark, base_dir, "card_updates").select("update_id", "customerid", "creditcard", "updated_at")


def customer_card_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_card_history(
        _customers(spark, base_dir).select("customerid", "creditcard", "created_at"), _updates(spark, base_dir))


def dim_customer_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "star")
    return load_dim_customer(spark, _customers(spark, base_dir), _updates(spark, base_dir),
                             os.path.join(out, "dim_customer")).select(*DIM_COLUMNS)


def fact_order_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the dimension first, then the facts against the stored dimension."""
    out = out_dir or shared_dir(spark, "star")
    dim = load_dim_customer(spark, _customers(spark, base_dir), _updates(spark, base_dir),
                            os.path.join(out, "dim_customer"))
    orders = read_table(spark, base_dir, "shop_orders").select(
        "orderid", "orderdate", "customerid", "netamount", "tax", "totalamount")
    facts = fact_orders(orders, dim)
    path = os.path.join(out, "fact_order")
    facts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def sales_by_card_status_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the dimension and the facts, then reports from the stored tables."""
    out = out_dir or shared_dir(spark, "star")
    facts = fact_order_load_job(spark, base_dir, out)
    return sales_by_card_status(facts, spark.read.parquet(os.path.join(out, "dim_customer")))


# Reference SQL (DuckDB).

_CARD_HISTORY_TEMPLATE = """
WITH ev AS (
  SELECT customerid, creditcard, created_at AS ts, 2 * customerid + 2 AS version_key FROM shop_customers
  UNION ALL
  SELECT u.customerid, arg_max(u.creditcard, u.update_id), u.updated_at, 2 * max(u.update_id) + 1
  FROM card_updates u JOIN shop_customers c ON u.customerid = c.customerid
  WHERE u.updated_at > c.created_at GROUP BY u.customerid, u.updated_at),
o AS (SELECT *, lag(creditcard) OVER (PARTITION BY customerid ORDER BY ts) AS prev,
             row_number() OVER (PARTITION BY customerid ORDER BY ts) AS rn FROM ev),
k AS (SELECT * FROM o WHERE rn = 1 OR creditcard IS DISTINCT FROM prev)
SELECT customerid, creditcard, valid AS isvalid, ts AS valid_from,
       lead(ts) OVER (PARTITION BY customerid ORDER BY ts) AS valid_to, version_key
FROM (SELECT *, {validity} AS valid FROM k)
"""

_CARD_VERSIONS_SQL = _CARD_HISTORY_TEMPLATE.format(validity=CARD_VALIDITY_SQL)
CUSTOMER_CARD_HISTORY_SQL = f"SELECT * EXCLUDE (version_key) FROM ({_CARD_VERSIONS_SQL})"

DIM_CUSTOMER_LOAD_SQL = f"""
WITH n AS ({_CARD_VERSIONS_SQL})
SELECT n.version_key AS customer_key, '{SOURCE_SYSTEM}' AS source_system,
       n.customerid, coalesce(c.firstname, 'Unknown') AS firstname, coalesce(c.lastname, 'Unknown') AS lastname,
       coalesce(c.country, 'Unknown') AS country,
       CASE WHEN n.isvalid IS NULL THEN 'unknown' WHEN n.isvalid THEN 'valid' ELSE 'invalid' END AS card_status,
       n.valid_from, coalesce(n.valid_to, TIMESTAMP '{OPEN_END}') AS valid_to
FROM n JOIN shop_customers c ON n.customerid = c.customerid
UNION ALL
SELECT 0, '{SOURCE_SYSTEM}', -1, 'Unknown', 'Unknown', 'Unknown', 'unknown',
       TIMESTAMP '{UNKNOWN_START}', TIMESTAMP '{OPEN_END}'
"""

FACT_ORDER_LOAD_SQL = f"""
WITH d AS ({DIM_CUSTOMER_LOAD_SQL}),
o AS (SELECT DISTINCT orderid, orderdate, customerid, netamount, tax, totalamount FROM shop_orders),
m AS (SELECT o.*, d.customer_key AS k, d.valid_from AS f FROM o LEFT JOIN d
        ON d.customer_key <> 0 AND o.customerid = d.customerid
       AND d.valid_from <= CAST(o.orderdate AS TIMESTAMP) AND CAST(o.orderdate AS TIMESTAMP) < d.valid_to)
SELECT orderid, CAST(strftime(orderdate, '%Y%m%d') AS INT) AS date_key,
       coalesce(k, 0) AS customer_key, CASE WHEN k IS NULL THEN -1 ELSE customerid END AS customerid,
       coalesce(f, TIMESTAMP '{UNKNOWN_START}') AS customer_valid_from, netamount, tax, totalamount
FROM m
"""

SALES_BY_CARD_STATUS_SQL = f"""
WITH f AS ({FACT_ORDER_LOAD_SQL}), d AS ({DIM_CUSTOMER_LOAD_SQL})
SELECT CAST(date_trunc('month', strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
       d.country, d.card_status, count(*) AS order_count, CAST(sum(f.netamount) AS DECIMAL(22,2)) AS netamount,
       CAST(sum(f.tax) AS DECIMAL(22,2)) AS tax, CAST(sum(f.totalamount) AS DECIMAL(22,2)) AS totalamount
FROM f JOIN d ON f.customer_key = d.customer_key
GROUP BY ALL
"""
