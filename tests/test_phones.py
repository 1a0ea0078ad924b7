import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import clean, profile
from millrace.operators.quantiles import exact_quantiles
from millrace.plans import phones
from millrace.plans import phones_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    ("drop_duplicates", phones.drop_duplicates_job, sql.DROP_DUPLICATES_SQL),
    ("flag_duplicates", phones.flag_duplicates_job, sql.FLAG_DUPLICATES_SQL),
    ("fill_constant", phones.fill_constant_job, sql.FILL_CONSTANT_SQL),
    ("fill_backward", phones.fill_backward_job, sql.FILL_BACKWARD_SQL),
    ("fill_forward", phones.fill_forward_job, sql.FILL_FORWARD_SQL),
    ("fill_median", phones.fill_median_job, sql.FILL_MEDIAN_SQL),
    ("fill_mean", phones.fill_mean_job, sql.FILL_MEAN_SQL),
    ("drop_null_rows", phones.drop_null_rows_job, sql.DROP_NULL_ROWS_SQL),
    ("filter_null_rows", phones.filter_null_rows_job, sql.FILTER_NULL_ROWS_SQL),
    ("standardize", phones.standardize_job, sql.STANDARDIZE_SQL),
    ("iqr_outlier_filter", phones.iqr_outlier_filter_job, sql.IQR_OUTLIER_FILTER_SQL),
    ("head_rows", phones.head_rows_job, sql.HEAD_ROWS_SQL),
    ("profile_null_counts", phones.profile_null_counts_job, sql.PROFILE_NULL_COUNTS_SQL),
    ("count_unique", phones.count_unique_job, sql.COUNT_UNIQUE_SQL),
    ("profile_shape", phones.profile_shape_job, sql.PROFILE_SHAPE_SQL),
    ("quantiles_iqr", phones.quantiles_iqr_job, sql.QUANTILES_IQR_SQL),
    ("profile_describe", phones.profile_describe_job, sql.PROFILE_DESCRIBE_SQL),
    ("boxplot_stats", phones.boxplot_stats_job, sql.BOXPLOT_STATS_SQL),
    ("phone_price_bands", phones.phone_price_bands_job, sql.PHONE_PRICE_BANDS_SQL),
    ("body_dimensions", phones.body_dimensions_job, sql.BODY_DIMENSIONS_SQL),
    ("weight_variants", phones.weight_variants_job, sql.WEIGHT_VARIANTS_SQL),
    ("phone_catalog_clean", phones.phone_catalog_clean_job, sql.PHONE_CATALOG_CLEAN_SQL),
    ("phone_specs_clean", phones.phone_specs_clean_job, sql.PHONE_SPECS_CLEAN_SQL),
    ("phone_dataset", phones.phone_dataset_job, sql.PHONE_DATASET_SQL),
    ("phone_dataset_by_id", phones.phone_dataset_by_id_job, sql.PHONE_DATASET_BY_ID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_phone_job_matches_sql(spark, folder, name, job, reference):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, base), reference, base)


def _one_column(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"row_no long, {name} {dtype}")


def test_backfill_and_forward_fill_examples(spark):
    df = _one_column(spark, [None, 5.0, None, None, 7.0, None])
    back = [r.x for r in clean.fill_backward(df, "x").orderBy("row_no").collect()]
    fwd = [r.x for r in clean.fill_forward(df, "x").orderBy("row_no").collect()]
    assert back == [5.0, 5.0, 7.0, 7.0, 7.0, None]
    assert fwd == [None, 5.0, 5.0, 5.0, 7.0, 7.0]


def test_fill_carries_across_buckets(spark):
    values = [None if i % 7 else float(i) for i in range(60)] + [None] * 5
    df = _one_column(spark, values).repartition(5)
    got = [r.x for r in clean.fill_forward(df, "x", bucket_rows=4).orderBy("row_no").collect()]
    want, last = [], None
    for v in values:
        last = v if v is not None else last
        want.append(last)
    assert got == want
    got_b = [r.x for r in clean.fill_backward(df, "x", bucket_rows=3).orderBy("row_no").collect()]
    want_b, nxt = [], None
    for v in reversed(values):
        nxt = v if v is not None else nxt
        want_b.append(nxt)
    assert got_b == list(reversed(want_b))


def test_quartiles_and_fences(spark):
    df = _one_column(spark, [1.0, 2.0, 3.0, 10.0])
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 4.75]
    kept = [r.x for r in clean.iqr_outlier_filter(df, ["x"]).collect()]
    assert sorted(kept) == [1.0, 2.0, 3.0]
    on_fence = _one_column(spark, [1.0, 2.0, 3.0, 4.0, 7.0])
    assert clean.iqr_outlier_filter(on_fence, ["x"]).count() == 5
    box = profile.boxplot_stats(spark, on_fence, ["x"]).first()
    assert box.upper_fence == 7.0 and box.upper_whisker == 7.0 and box.outlier_count == 0


def test_exact_quantiles_agree_with_sorting_over_narrowing_passes(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice([rnd.gauss(0, 1), rnd.expovariate(0.01), 5.0]) for _ in range(3000)]
    values += [float("nan"), None]
    df = _one_column(spark, values).repartition(6)
    probs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    got = exact_quantiles(df, ["x"], probs, bins=4, collect_limit=16)["x"]
    present = sorted(v for v in values if v is not None and v == v)
    n = len(present)
    for p, g in zip(probs, got):
        h = (n - 1) * p
        lo, hi = int(h // 1), -int(-h // 1)
        want = present[lo] + (present[hi] - present[lo]) * (h - lo)
        assert g == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_median_fill_is_fractional(spark):
    df = spark.createDataFrame([(0, 1), (1, None), (2, 4)], "row_no long, x int")
    df = df.withColumn("x", F.col("x").cast("double"))
    assert [r.x for r in clean.fill_median(df, "x").orderBy("row_no").collect()] == [1.0, 2.5, 4.0]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(0, 1.0, 4.0), (1, 3.0, 4.0)], "row_no long, a double, b double")
    rows = clean.standardize(df, ["a", "b"], ["row_no"]).orderBy("row_no").collect()
    assert [(r.a, r.b) for r in rows] == [(-1.0, 0.0), (1.0, 0.0)]


def test_duplicates_nan_equals_null(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 2), (1, float("nan"), 2), (2, None, 2), (3, 1.0, 2), (4, 1.0, None)],
        "row_no long, a double, b int")
    flags = {r.row_no: r.is_duplicate for r in clean.flag_duplicates(df).collect()}
    assert flags == {0: False, 1: False, 2: True, 3: True, 4: False}
    kept = sorted(r.row_no for r in clean.drop_duplicates(df).collect())
    assert kept == [0, 1, 4]
    nan_row = [r for r in clean.drop_duplicates(df).collect() if r.row_no == 1][0]
    assert nan_row.a != nan_row.a


def _variants(spark, weight):
    df = spark.createDataFrame([(0, weight)], "row_no long, body_weight string")
    return [(r.weight, r.config) for r in phones.weight_variants(df).orderBy("variant").collect()]


def test_weight_variant_cases(spark):
    assert _variants(spark, "331 g (Wi-Fi) / 341 g (3G/LTE) (11.68 oz);") == [(331.0, "Wi-Fi"), (341.0, "3G/LTE")]
    assert _variants(spark, "140 g (4.94 oz)") == [(140.0, "Standard")]
    assert _variants(spark, "150 g / 160 g (5.6 oz)") == [(150.0, ""), (160.0, "5.6 oz")]
    assert _variants(spark, "-") == [(None, "Standard")]
    assert _variants(spark, "150 g (Slim), 165 g (Max) (5.8 oz)") == [(150.0, "Slim"), (165.0, "Max")]


def test_dimension_cases(spark):
    df = spark.createDataFrame(
        [(0, "146.7 x 71.5 x 7.4 mm (5.78 in)"), (1, "-"), (2, "146.7 x 71.5 mm"),
         (3, "146.7 × 71.5 × 7.4 mm"), (4, None)], "row_no long, body_dimensions string")
    rows = [(r.height, r.width, r.depth) for r in phones.body_dimensions(df).orderBy("row_no").collect()]
    assert rows == [(146.7, 71.5, 7.4), (None, None, None), (146.7, 71.5, None),
                    (None, None, None), (None, None, None)]


def test_sample_is_reproducible_and_exact(spark, sf001):
    specs = phones._specs(spark, sf001)
    a = sorted(r.row_no for r in phones.sample_rows_job(spark, sf001).collect())
    b = sorted(r.row_no for r in phones.sample_rows(specs.repartition(7)).collect()) if hasattr(phones, "sample_rows") else None
    from millrace.operators.sampling import sample_rows
    b = sorted(r.row_no for r in sample_rows(specs.repartition(7), 100, 42).collect())
    c = sorted(r.row_no for r in sample_rows(specs, 100, 43).collect())
    assert len(a) == 100 == len(set(a))
    assert a == b and a != c
    assert len(sample_rows(specs, 10 ** 6, 1).collect()) == specs.count()


def test_approx_quantiles_within_error(spark, sf001):
    q = {r.column_name: r for r in phones.quantiles_approx_job(spark, sf001).collect()}
    specs = phones._specs(spark, sf001).toPandas()
    for c in phones.PHONE_MEASUREMENTS:
        vals = [v for v in specs[c].tolist() if v == v and v is not None]
        n = len(vals)
        assert q[c].n == n
        for p, v in [(0.25, q[c].q1), (0.5, q[c].median), (0.75, q[c].q3)]:
            assert v in vals
            assert sum(x < v for x in vals) <= p * n + 0.01 * n
            assert sum(x <= v for x in vals) >= p * n - 0.01 * n
