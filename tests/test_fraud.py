import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from millrace.functions.cards import card_is_valid
from millrace.plans import fraud
from millrace.streaming import fraud as streaming_fraud
from tests.oracle import assert_matches_sql


def test_card_checksum_cases(spark):
    # Card numbers made up for the test.
    cards = ["79927398713", "0079927398713", "79927398710", "4111 1111", None, "0", "",
             " \t79927398713\n", "7992-7398-713", "７９９２７３９８７１３",
             "n/a", "+79927398713"]
    df = spark.createDataFrame([(c,) for c in cards], "card string")
    got = [r[0] for r in df.select(card_is_valid(F.col("card"))).collect()]
    assert got == [True, True, False, False, None, True, False, True, False, False, False, False]


def test_one_changed_digit_breaks_a_valid_card(spark):
    valid = "4539578763621486"
    variants = [valid[:i] + str((int(valid[i]) + k) % 10) + valid[i + 1:]
                for i in range(len(valid)) for k in range(1, 10)]
    df = spark.createDataFrame([(valid,)] + [(v,) for v in variants], "card string")
    flags = [r[0] for r in df.select(card_is_valid(F.col("card"))).collect()]
    assert flags[0] is True and not any(flags[1:])


def test_fraud_loss_small(spark):
    orders = spark.createDataFrame(
        [(1, "2024-01-01", 1, Decimal("10.00")), (1, "2024-01-01", 1, Decimal("10.00")),
         (2, "2024-01-01", 2, Decimal("5.50")), (3, "2024-01-02", 3, Decimal("1.00")),
         (4, "2024-01-02", None, Decimal("7.00")), (5, "2024-01-02", 9, Decimal("7.00")),
         (6, "2024-01-02", 4, Decimal("2.00"))],
        "orderid long, orderdate string, customerid long, netamount decimal(12,2)",
    ).withColumn("orderdate", F.to_date("orderdate"))
    customers = spark.createDataFrame(
        [(1, "X", "79927398710"), (2, "X", "79927398710"), (3, None, "1234"), (4, "Y", None)],
        "customerid long, country string, creditcard string",
    )
    rows = sorted(tuple(r) for r in fraud.fraud_loss(orders, customers).collect())
    assert rows == [
        ("2024-01-01|X", __import__("datetime").date(2024, 1, 1), "X", Decimal("15.50")),
        ("2024-01-02|", __import__("datetime").date(2024, 1, 2), None, Decimal("1.00")),
    ]


def test_fraud_loss_matches_sql(spark, sf001):
    assert_matches_sql(fraud.fraud_loss_job(spark, sf001), fraud.FRAUD_LOSS_SQL, sf001)


def test_fraud_orders_matches_sql(spark, sf001):
    assert_matches_sql(fraud.fraud_orders_job(spark, sf001), fraud.FRAUD_ORDERS_SQL, sf001)


def test_fraud_amount_by_validity_matches_sql(spark, sf001):
    assert_matches_sql(fraud.fraud_amount_by_validity_job(spark, sf001),
                       fraud.FRAUD_AMOUNT_BY_VALIDITY_SQL, sf001)


def test_card_validation_matches_sql(spark, sf001):
    assert_matches_sql(fraud.card_validation_job(spark, sf001), fraud.CARD_VALIDATION_SQL, sf001)


def test_order_quantiles_within_error(spark, sf001):
    fo = fraud.fraud_orders_job(spark, sf001)
    approx = {r["country"]: r for r in fraud.order_amount_quantiles_approx(fo).collect()}
    amounts = {}
    for r in fo.select("country", F.col("netamount").cast("double").alias("a")).collect():
        amounts.setdefault(r["country"], []).append(r["a"])
    for country, vals in amounts.items():
        row = approx[country]
        n = len(vals)
        assert row["order_count"] == n
        for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = row[key]
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_more_input_means_more_parts_of_orders(spark):
    rows = spark.range(0, 400, 1, 40).selectExpr("id DIV 2 AS orderid", "DATE'2024-01-01' AS orderdate", "1L AS customerid",
                                                 "CAST(1 AS DECIMAL(12,2)) AS netamount")
    distinct = fraud.distinct_orders(rows)
    assert distinct.count() == 200
    assert distinct.rdd.getNumPartitions() >= 2 * 40


def test_stream_counts_late_orders_and_copies_in_later_batches_once(spark, tmp_path):
    # Orders and card made up for the test: order 1 comes again in a later file, and order 3 lands between the others but arrives last.
    day, at = dt.date(2024, 1, 1), lambda hour: dt.datetime(2024, 1, 2, hour)
    order = lambda key, hour, amount: (key, day, 7, Decimal(amount), Decimal(0), Decimal(amount), at(hour))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    customers = spark.createDataFrame([(7, None, "1234567890123456")], "customerid bigint, country string, creditcard string")
    for rows in ([order(1, 1, 10), order(2, 9, 20), order(2, 9, 20)], [order(1, 1, 10), order(4, 11, 5)], [order(3, 5, 7), order(4, 11, 5)]):
        spark.createDataFrame(rows, streaming_fraud.ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        streaming_fraud.run_fraud_loss_stream(spark, landing, customers, out, checkpoint, pattern="*.parquet")
    totals = {r.batch: r.netamount for r in spark.read.parquet(out).collect()}
    assert totals == {0: 30, 1: 35, 2: 42}
    # No batch loads what is known of all earlier orders.
    assert not (tmp_path / "checkpoint" / "state").exists()
