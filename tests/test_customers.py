import datetime as dt
import os

import pytest

from millrace.plans import customers
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_of_all_systems_matches_sql(spark, scratch, folder):
    base = os.path.join(data_root(), folder)
    rows = customers.all_customers_job(spark, base, scratch)
    assert_matches_sql(rows.drop("customer_key"), customers.ALL_CUSTOMERS_SQL, base)
    assert rows.select("customer_key").distinct().count() == rows.count()


def people(spark, *rows):
    return spark.createDataFrame([(i, name, "X", "valid", dt.datetime(year, 1, 1), dt.datetime(9999, 12, 31)) for i, name, year in rows],
                                 "customerid long, name string, country string, card_status string, valid_from timestamp_ntz, "
                                 "valid_to timestamp_ntz")


def keys(spark, path):
    return {(r.source_system, r.customerid, r.valid_from.year): r.customer_key for r in customers.read_customers(spark, path).collect()}


def test_keys_last_across_reloads_in_any_order(spark, scratch):
    customers.load_customers(people(spark, (1, "A", 2020), (2, "B", 2020)), "east", scratch)
    first = keys(spark, scratch)
    customers.load_customers(people(spark, (1, "C", 2020)), "west", scratch)
    customers.load_customers(people(spark, (0, "N", 2019), (1, "A", 2020), (1, "A", 2022)), "east", scratch)
    second = keys(spark, scratch)
    assert set(second) == {("Unknown", -1, 1900), ("west", 1, 2020), ("east", 0, 2019), ("east", 1, 2020), ("east", 1, 2022)}
    assert second["east", 1, 2020] == first["east", 1, 2020] and len(set(second.values())) == 5
    customers.load_customers(people(spark, (2, "B", 2020), (1, "A", 2022)), "east", scratch)
    third = keys(spark, scratch)
    assert third["east", 2, 2020] == first["east", 2, 2020] and third["east", 1, 2022] == second["east", 1, 2022]


def test_a_load_with_nulls_changes_nothing(spark, scratch):
    customers.load_customers(people(spark, (1, "A", 2020)), "east", scratch)
    before = keys(spark, scratch)
    with pytest.raises(ValueError, match="name"):
        customers.load_customers(people(spark, (1, "A", 2020), (2, None, 2020)), "east", scratch)
    assert keys(spark, scratch) == before
