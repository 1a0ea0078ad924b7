import datetime as dt

from millrace.plans import dimensional as dm
from tests.oracle import assert_matches_sql


def test_card_history_matches_sql(spark, sf001):
    assert_matches_sql(dm.customer_card_history_job(spark, sf001), dm.CUSTOMER_CARD_HISTORY_SQL, sf001)


def test_card_history_rules(spark):
    t = dt.datetime
    # Card numbers made up for the test.
    customers = spark.createDataFrame(
        [(1, "79927398713", t(2024, 1, 1)), (2, None, t(2024, 1, 1))],
        "customerid long, creditcard string, created_at timestamp_ntz")
    updates = spark.createDataFrame(
        [(10, 1, "79927398713", t(2024, 2, 1)),   # equal card: no change
         (11, 1, "1234", t(2024, 3, 1)),
         (12, 1, "79927398713", t(2024, 3, 1)),   # same instant, higher id wins
         (13, 1, None, t(2024, 4, 1)),
         (14, 2, "1", t(2023, 12, 1)),            # before creation: ignored
         (15, 9, "1", t(2024, 5, 1))],            # unknown customer: ignored
        "update_id long, customerid long, creditcard string, updated_at timestamp_ntz")
    rows = sorted((tuple(r) for r in dm.customer_card_history(customers, updates).collect()),
                  key=lambda r: (r[0], r[3]))
    assert rows == [
        (1, "79927398713", True, t(2024, 1, 1), t(2024, 4, 1)),
        (1, None, None, t(2024, 4, 1), None),
        (2, None, None, t(2024, 1, 1), None),
    ]


def test_dim_and_fact_loads(spark, sf001, scratch):
    dim = dm.dim_customer_load_job(spark, sf001, scratch)
    assert_matches_sql(dim, dm.DIM_CUSTOMER_LOAD_SQL, sf001)
    assert dim.select("customer_key").distinct().count() == dim.count()
    assert dm.null_violations(dim) == {}
    facts = dm.fact_order_load_job(spark, sf001, scratch + "/second")
    assert_matches_sql(facts, dm.FACT_ORDER_LOAD_SQL, sf001)
    assert facts.select("orderid").distinct().count() == facts.count()
    assert facts.where("customer_key IS NULL OR customerid IS NULL OR customer_valid_from IS NULL").count() == 0
    orphans = facts.join(dim, "customer_key", "left_anti").count()
    assert orphans == 0
