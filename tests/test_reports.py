import datetime as dt

import pytest

from millrace.plans import dimensional, fraud, phones, positions, product_sales, world
from millrace.plans.fraud_history import stale_losses
from millrace.sources.tables import PHONE_MEASUREMENTS, PHONE_SPEC_COLUMNS, read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (fraud.fraud_loss_by_month_job, fraud.FRAUD_LOSS_BY_MONTH_SQL),
    (world.language_share_job, world.LANGUAGE_SHARE_SQL),
    (dimensional.sales_by_card_status_job, dimensional.SALES_BY_CARD_STATUS_SQL),
    (product_sales.sales_by_region_job, product_sales.SALES_BY_REGION_SQL),
    (positions.closest_approaches_job, positions.CLOSEST_APPROACHES_SQL),
])
def test_reports_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_passes_follow_event_time(spark):
    names = ["Asia", "Asia", "Europe", None, None, "Asia"]
    at = [dt.datetime(2024, 1, 1, hour) for hour in range(6)]
    rows = [(at[i], f"f{i}", names[i]) for i in (3, 0, 5, 1, 4, 2)]
    nearest = spark.createDataFrame(rows, "event_ts timestamp_ntz, file_name string, continent string")
    got = [tuple(r) for r in positions.continent_passes(nearest).orderBy("pass_no").collect()]
    assert got == [(1, "Asia", at[0], at[1], 2), (2, "Europe", at[2], at[2], 1),
                   (3, None, at[3], at[4], 2), (4, "Asia", at[5], at[5], 1)]
    assert positions.continent_passes(nearest.limit(0)).count() == 0


def test_correlations(spark):
    columns = [*phones.CLEAN_MEASUREMENTS, "price_range"]
    values = {columns[0]: [1.0, 2.0, 3.0], columns[1]: [2.0, 4.0, 7.0], columns[2]: [1.0, float("inf"), 2.0]}
    rows = [[values.get(c, [5.0] * 3)[i] for c in columns] for i in range(3)]
    got = {(r.feature_a, r.feature_b): r.correlation
           for r in phones.feature_correlations(spark.createDataFrame(rows, columns)).collect()}
    assert len(got) == 105
    present = {pair: value for pair, value in got.items() if value is not None}
    assert present == {tuple(sorted(columns[:2])): pytest.approx(0.993399, abs=1e-6)}


def test_stale_losses_are_open_and_absent(spark):
    schema = "id string, orderdate date, country string, netamount decimal(22,2), valid_from timestamp_ntz, valid_to timestamp_ntz"
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)
    history = spark.createDataFrame([("a", day, "x", None, at, None), ("b", day, "x", None, at, None),
                                     ("c", day, "x", None, at, at)], schema)
    assert [r.id for r in stale_losses(history, history.where("id = 'a'")).collect()] == ["b"]


def test_lines_without_partners_count_as_unknown(spark):
    lines = spark.createDataFrame(
        [(1, 1, 2.0, 10.0, 0.5), (1, 1, 2.0, 10.0, 0.5), (1, 1, 3.0, 10.0, None), (2, 9, None, 4.0, 0.0), (8, None, 1.0, 1.0, 0.0)],
        "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double, l_discount double")
    orders = spark.createDataFrame([(1, 5, dt.datetime(2024, 3, 9)), (2, None, None)],
                                   "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    customers = product_sales.customer_regions(
        spark.createDataFrame([(5, 1)], "c_custkey long, c_nationkey int"),
        spark.createDataFrame([(1, 1)], "n_nationkey int, n_regionkey int"),
        spark.createDataFrame([(1, "Asia")], "r_regionkey int, r_name string"))
    products = product_sales.product_types(spark.createDataFrame([(1, "Small")], "p_partkey long, p_type string"))
    facts = product_sales.order_line_facts(lines, orders, customers, products)
    assert not dimensional.null_violations(facts.select("order_date", "customer_key", "product_key"))
    got = {tuple(r) for r in product_sales.sales_by_region(facts, customers, products).collect()}
    assert got == {(dt.date(2024, 3, 1), "Asia", "Small", 2, 5.0, 5.0), (dt.date(1900, 1, 1), "Unknown", "Unknown", 2, 1.0, 5.0)}


def test_closest_approach_prefers_the_earliest_and_crosses_the_date_line(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    feed = spark.createDataFrame([("c", at(2), 0.0, -179.0), ("b", at(1), 0.0, -179.0), ("a", at(1), 0.0, -179.0), ("d", at(0), 0.0, 170.0)],
                                 "file_name string, event_ts timestamp_ntz, latitude double, longitude double")
    places = spark.createDataFrame([("x", "X", "Y", 0.0, 179.0)], "country string, name string, continent string, latitude double, longitude double")
    found = positions.closest_approaches(feed, places).collect()
    assert [(r.file_name, r.event_ts, round(r.distance_km, 3)) for r in found] == [("a", at(1), 222.390)]
    none = positions.closest_approaches(feed.limit(0), places).collect()
    assert [tuple(r) for r in none] == [("x", "X", "Y", None, None, None, None, None)]


def test_dropouts_complete_the_dataset(spark, sf0001):
    lost = phones.phone_dataset_dropouts_job(spark, sf0001).collect()
    kept = {r.row_no for r in phones.phone_dataset_job(spark, sf0001).select("row_no").collect()}
    assert sorted([r.row_no for r in lost] + list(kept)) == sorted(r.row_no for r in read_table(spark, sf0001, "phone_specs").collect())


def test_dropouts_name_the_first_reason(spark):
    def phone(n, price=1, **other):
        values = dict.fromkeys(PHONE_SPEC_COLUMNS, 1) | dict.fromkeys(PHONE_MEASUREMENTS, 1.0) | {"row_no": n, "id": n, "price_range": price}
        return tuple((values | other)[c] for c in PHONE_SPEC_COLUMNS)

    kinds = {c: "double" for c in PHONE_MEASUREMENTS}
    specs = spark.createDataFrame(
        [phone(0), phone(1, id=0), phone(2, wifi=None, clock_speed=float("nan")), phone(3, talk_time=9.0, fc=7.0), phone(4), phone(5, 8),
         *(phone(n) for n in range(6, 20))], ", ".join(f"{c} {kinds.get(c, 'long')}" for c in PHONE_SPEC_COLUMNS))
    catalog = spark.createDataFrame(
        [(n, n, "B", f"P{n}", "", "1 x 1 x 1 mm", "-" if n == 4 else "140 g (4.94 oz)", "720 x 1280 pixels, 16:9 ratio") for n in range(20)],
        "row_no long, id long, brand string, phone string, picture_url_small string, body_dimensions string, body_weight string, "
        "display_resolution string")
    bands = spark.createDataFrame([(1, 0, 9)], "range_id int, min_price int, max_price int")
    got = [tuple(r) for r in phones.phone_dataset_dropouts(specs, catalog, bands).orderBy("row_no").collect()]
    assert got == [(1, "B", "P1", "duplicate", []), (2, "B", "P2", "missing value", ["clock_speed", "wifi"]),
                   (3, "B", "P3", "outlier", ["fc_megapixel", "talk_time"]), (4, "B", "P4", "catalog", []), (5, "B", "P5", "price band", [])]
