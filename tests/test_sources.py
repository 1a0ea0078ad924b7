"""Declared sources, the SQL card check, and the reports that use them."""

import os

import pytest

from millrace.functions.sql import register_functions
from millrace.operators.joins import join_suffixed
from millrace.plans import fraud, fraud_recovery, relationships
from millrace.sources.catalog import SourceError, declare_sources
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(relationships.relationship_check_job(spark, base), relationships.RELATIONSHIP_CHECK_SQL, base)
    assert_matches_sql(fraud_recovery.loss_recovered_job(spark, base), fraud_recovery.LOSS_RECOVERED_SQL, base)


def test_card_check_by_name_equals_the_column(spark, sf001):
    register_functions(spark)
    declare_sources(spark, sf001, ["shop_customers"])
    by_name = spark.sql("SELECT customerid, creditcard, card_is_valid(creditcard) AS isvalid FROM shop_customers")
    want = fraud.card_validation_job(spark, sf001)
    assert by_name.exceptAll(want).count() == 0 and by_name.count() == want.count()
    assert "Python" not in by_name._jdf.queryExecution().executedPlan().toString()


def test_sources_that_are_not_as_declared(spark, scratch):
    spark.range(3).selectExpr("id", "'x' AS kind").write.parquet(os.path.join(scratch, "things.parquet"))
    declare = lambda name, **sources: declare_sources(spark, scratch, [name], sources)
    declare("things", things="id bigint")
    assert spark.table("things").columns == ["id"]
    for message, name, ddl in [("no table", "others", "id bigint"), ("no column size", "things", "id bigint, size int"),
                               ("things.kind is string, not int", "things", "kind int")]:
        with pytest.raises(SourceError, match=message):
            declare(name, **{name: ddl})
    with pytest.raises(SourceError, match="not declared"):
        declare_sources(spark, scratch, ["unheard_of"])


def test_clashing_columns_get_a_suffix(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k int, name string, name_right int")
    right = spark.createDataFrame([(1, "x", 0.5), (1, "y", 0.25)], "k int, name string, size double")
    joined = join_suffixed(left, right, "k")
    assert joined.columns == ["k", "name", "name_right", "name_right_right", "size"]
    assert sorted(map(tuple, joined.collect()), key=str) == [(1, "a", 5, "x", 0.5), (1, "a", 5, "y", 0.25), (2, "b", 6, None, None)]
