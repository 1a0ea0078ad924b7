"""What card corrections have taken back from the fraud loss, and what they have added.

The report is SQL over the declared sources; the card check is called by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import register_functions
from millrace.plans.fraud import CARD_VALIDITY_SQL
from millrace.sources.catalog import declare_sources

#: A buyer's orders are summed before the join, so a busy buyer reaches it as one row.
LOSS_RECOVERED = """
WITH corrected AS (
  SELECT customerid, max_by(creditcard, struct(updated_at, update_id)) AS creditcard, true AS found
  FROM card_updates GROUP BY customerid),
buyers AS (
  SELECT c.customerid, c.country, coalesce(NOT card_is_valid(c.creditcard), false) AS before,
         coalesce(NOT card_is_valid(CASE WHEN u.found THEN u.creditcard ELSE c.creditcard END), false) AS after
  FROM shop_customers c LEFT JOIN corrected u ON c.customerid = u.customerid),
bought AS (
  SELECT customerid, sum(netamount) AS amount
  FROM (SELECT any_value(customerid) AS customerid, any_value(netamount) AS netamount FROM shop_orders GROUP BY orderid)
  WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT country,
       CAST(sum(if(before, amount, 0)) AS DECIMAL(22,2)) AS loss_before,
       CAST(sum(if(before AND NOT after, amount, 0)) AS DECIMAL(22,2)) AS recovered,
       CAST(sum(if(after AND NOT before, amount, 0)) AS DECIMAL(22,2)) AS added,
       CAST(sum(if(after, amount, 0)) AS DECIMAL(22,2)) AS loss_after
FROM buyers JOIN bought ON buyers.customerid = bought.customerid
WHERE before OR after GROUP BY country
"""


def loss_recovered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: the loss by the cards as first stored and by the corrected ones, and the two differences."""
    declare_sources(spark, base_dir, ["shop_orders", "shop_customers", "card_updates"])
    register_functions(spark)
    return spark.sql(LOSS_RECOVERED)


#: Reference SQL (DuckDB).
LOSS_RECOVERED_SQL = f"""
WITH latest AS (SELECT * FROM card_updates QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY updated_at DESC, update_id DESC) = 1),
cards AS (SELECT customerid, country, creditcard, 1 AS side FROM shop_customers
          UNION ALL
          SELECT c.customerid, c.country, CASE WHEN u.update_id IS NULL THEN c.creditcard ELSE u.creditcard END, 2
          FROM shop_customers c LEFT JOIN latest u ON c.customerid = u.customerid),
judged AS (SELECT customerid, country, side, coalesce({CARD_VALIDITY_SQL} = false, false) AS lost FROM cards),
both_sides AS (SELECT customerid, any_value(country) AS country, bool_or(lost AND side = 1) AS b, bool_or(lost AND side = 2) AS a
               FROM judged GROUP BY customerid),
o AS (SELECT DISTINCT orderid, customerid, netamount FROM shop_orders)
SELECT country, CAST(coalesce(sum(netamount) FILTER (b), 0) AS DECIMAL(22,2)) AS loss_before,
       CAST(coalesce(sum(netamount) FILTER (b AND NOT a), 0) AS DECIMAL(22,2)) AS recovered,
       CAST(coalesce(sum(netamount) FILTER (a AND NOT b), 0) AS DECIMAL(22,2)) AS added,
       CAST(coalesce(sum(netamount) FILTER (a), 0) AS DECIMAL(22,2)) AS loss_after
FROM o JOIN both_sides USING (customerid) WHERE a OR b GROUP BY country
"""
