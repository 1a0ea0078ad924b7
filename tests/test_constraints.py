import datetime as dt

from millrace.operators.constraints import check_constraints, load_if_valid
from millrace.plans import fraud
from tests.oracle import assert_matches_sql


def test_order_rules_match_sql(spark, sf001, scratch):
    assert_matches_sql(fraud.orders_constraint_check_job(spark, sf001, scratch), fraud.ORDERS_CONSTRAINT_CHECK_SQL, sf001)


def test_failed_rules_refuse_the_batch(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "k long, v string")
    checks = {r.rule: (r.violations, r.passed) for r in check_constraints(df, ["k", "v"], ["k"]).collect()}
    assert checks == {"not_null:k": (1, False), "not_null:v": (1, False), "unique:k": (1, False)}
    assert not load_if_valid(df, check_constraints(df, ["k"], ["k"]), scratch + "/t")
    import os
    assert not os.path.exists(scratch + "/t")
    good = spark.createDataFrame([(1, "a")], "k long, v string")
    assert load_if_valid(good, check_constraints(good, ["k"], ["k"]), scratch + "/t")
