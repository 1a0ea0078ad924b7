"""Plan shape: scans read only the columns used, filters reach the scan, no Python per row."""

import contextlib
import io

from millrace.plans import dimensional, fraud, phones, world


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fraud_loss_plan(spark, sf001):
    plan = _plan(fraud.fraud_loss_job(spark, sf001))
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<orderid:bigint,orderdate:date,customerid:bigint,netamount:decimal(12,2)>" in plan
    assert "ReadSchema: struct<customerid:bigint,country:string,creditcard:string>" in plan
    assert "PushedFilters: [IsNotNull(customerid)]" in plan
    assert plan.count("partial_") >= 3


def test_relational_jobs_stay_on_the_jvm(spark, sf001):
    jobs = [fraud.fraud_orders_job, fraud.fraud_amount_by_validity_job, world.language_speakers_job,
            world.largest_city_per_country_job, dimensional.customer_card_history_job,
            phones.drop_duplicates_job, phones.flag_duplicates_job, phones.fill_backward_job,
            phones.phone_catalog_clean_job, phones.weight_variants_job]
    for job in jobs:
        assert "EvalPython" not in _plan(job(spark, sf001)), job.__name__


def test_duplicates_aggregate_before_shuffling(spark, sf001):
    plan = _plan(phones.drop_duplicates_job(spark, sf001))
    assert "partial_min" in plan and "Window" not in plan
