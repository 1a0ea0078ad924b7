"""Phone data preparation: clean the specification file, reshape the catalog, merge.

``phone_specs_clean`` applies, in this order: rename, drop repeated rows,
fill front-camera gaps with 0, backfill RAM in source row order, fill weight
with the median, drop incomplete rows, and drop rows with a value outside the
interquartile fences. ``phone_catalog_clean`` keeps meaningful catalog rows,
gives one row per weight configuration and splits body dimensions into
numbers. ``phone_dataset`` joins both by source row and attaches price bands.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.numeric import nan_as_null, nan_to_null
from millrace.operators import clean, profile, sampling
from millrace.operators.joins import join_suffixed
from millrace.operators.quantiles import approx_quantiles
from millrace.session import shared_dir
from millrace.sources.sinks import stored, write_csv
from millrace.sources.tables import PHONE_MEASUREMENTS, read_table

SPEC_RENAMES = {"blue": "bluetooth", "fc": "fc_megapixel", "pc": "pc_megapixel", "m_dep": "m_depth"}

CLEAN_SPEC_COLUMNS = [
    "row_no", "id", "phone_id", "bluetooth", "dual_sim", "four_g", "three_g", "touch_screen", "wifi",
    "price_range", "battery_power", "clock_speed", "fc_megapixel", "int_memory", "m_depth", "mobile_wt",
    "n_cores", "pc_megapixel", "px_height", "px_width", "ram", "sc_h", "sc_w", "talk_time",
]

CLEAN_MEASUREMENTS = [SPEC_RENAMES.get(c, c) for c in PHONE_MEASUREMENTS]

CATALOG_COLUMNS = [
    "row_no", "variant", "id", "brand", "phone", "body_dimensions", "body_weight", "display_resolution",
    "config", "weight", "height", "width", "depth",
]

# Minimum text lengths of a meaningful catalog row (strictly longer than these).
MIN_WEIGHT_TEXT = 10
MIN_RESOLUTION_TEXT = 20


def _filled_specs(specs: DataFrame) -> DataFrame:
    """Distinct specification rows under their new names, with the gaps filled that can be."""
    df = nan_as_null(specs).withColumnsRenamed(SPEC_RENAMES)
    df = clean.drop_duplicates(df, "row_no")
    df = clean.fill_constant(df, "fc_megapixel", 0.0)
    df = clean.fill_backward(df, "ram", "row_no")
    df = stored(df, "phone-specs-filled")
    return clean.fill_median(df, "mobile_wt")


def phone_specs_clean(specs: DataFrame) -> DataFrame:
    """The cleaned specification rows, all columns, in the documented order of steps."""
    df = stored(clean.drop_null_rows(_filled_specs(specs)), "phone-specs-complete")
    df = clean.iqr_outlier_filter(df, CLEAN_MEASUREMENTS)
    return df.select(*CLEAN_SPEC_COLUMNS)


def weight_variants(catalog: DataFrame) -> DataFrame:
    """One row per configuration of every non-NULL catalog weight: row_no, variant, weight, config."""
    return _with_variants(catalog.where(F.col("body_weight").isNotNull())).select(
        "row_no", "variant", "weight", "config")


def _with_variants(catalog: DataFrame) -> DataFrame:
    split = text.has_variants(F.col("body_weight"))
    exploded = catalog.select(
        "*", split.alias("_split"),
        F.posexplode(text.weight_variant_texts(F.col("body_weight"))).alias("variant", "_vt"),
    )
    label = F.when(F.col("_split"), text.weight_label(F.col("_vt")))
    return (
        exploded.withColumn("variant", F.col("variant").cast("int"))
        .withColumn("weight", text.weight_grams(F.col("_vt")))
        .withColumn("config", F.coalesce(label, F.lit("Standard")))
        .drop("_split", "_vt")
    )


def body_dimensions(catalog: DataFrame) -> DataFrame:
    """Height, width and depth in mm from every catalog body-dimension text."""
    parts = text.dimension_parts(F.col("body_dimensions"))
    return catalog.select(
        "row_no",
        text.dimension_part(parts, 0).alias("height"),
        text.dimension_part(parts, 1).alias("width"),
        text.dimension_part(parts, 2).alias("depth"),
    )


def phone_catalog_clean(catalog: DataFrame) -> DataFrame:
    """Meaningful catalog rows, one per weight configuration, with parsed dimensions."""
    kept = catalog.where(
        (F.length("body_weight") > MIN_WEIGHT_TEXT) & (F.length("display_resolution") > MIN_RESOLUTION_TEXT)
    ).drop("picture_url_small")
    parts = text.dimension_parts(F.col("body_dimensions"))
    return (
        _with_variants(kept)
        .withColumn("height", text.dimension_part(parts, 0))
        .withColumn("width", text.dimension_part(parts, 1))
        .withColumn("depth", text.dimension_part(parts, 2))
        .select(*CATALOG_COLUMNS)
    )


def _catalog_side(catalog_clean: DataFrame) -> DataFrame:
    return catalog_clean.withColumnRenamed("id", "catalog_id")


def phone_dataset(specs_clean: DataFrame, catalog_clean: DataFrame, bands: DataFrame) -> DataFrame:
    """Cleaned specs joined to catalog variants by source row, plus price-band limits.

    A phone with k weight variants gives k rows.
    """
    band = bands.select(F.col("range_id").alias("price_range"), "min_price", "max_price")
    both = join_suffixed(specs_clean, catalog_clean, "row_no", "inner", "_catalog").withColumnRenamed("id_catalog", "catalog_id")
    return both.join(band, "price_range", "inner").select(
        *CLEAN_SPEC_COLUMNS, *[c for c in _catalog_side(catalog_clean).columns if c != "row_no"], "min_price", "max_price")


def phone_dataset_by_id(specs_clean: DataFrame, catalog_clean: DataFrame, bands: DataFrame) -> DataFrame:
    """As ``phone_dataset`` but matching specs ``phone_id`` to the catalog id, whatever the rows."""
    cat = _catalog_side(catalog_clean).withColumnRenamed("row_no", "catalog_row_no")
    band = bands.select(F.col("range_id").alias("price_range"), "min_price", "max_price")
    return (
        specs_clean.join(cat, specs_clean["phone_id"] == cat["catalog_id"], "inner")
        .join(band, "price_range", "inner")
        .select(*CLEAN_SPEC_COLUMNS, *cat.columns, "min_price", "max_price")
    )


def phone_dataset_dropouts(specs: DataFrame, catalog: DataFrame, bands: DataFrame) -> DataFrame:
    """Phones that ``phone_dataset`` lacks, with the first step that dropped each and the columns at fault.

    Columns are named for missing values and outliers; the list is empty for
    the other reasons. Every specification row is either here or in the dataset.
    """
    def named(fault: Callable[[str], Column], columns: list[str]) -> Column:
        return F.array_compact(F.array(*(F.when(fault(c), c) for c in sorted(columns))))

    filled = stored(_filled_specs(specs), "phone-specs-filled")
    fences = profile.iqr_fences(clean.drop_null_rows(filled), CLEAN_MEASUREMENTS)
    judged = filled.select(
        "row_no", "price_range", named(lambda c: F.col(c).isNull(), CLEAN_SPEC_COLUMNS).alias("missing"),
        named(lambda c: clean.outside_fences([c], fences), CLEAN_MEASUREMENTS).alias("outside"))
    in_catalog = phone_catalog_clean(catalog).select("row_no", F.lit(True).alias("in_catalog")).distinct()
    in_bands = bands.select(F.col("range_id").alias("price_range"), F.lit(True).alias("in_bands")).distinct()
    reason = (F.when(F.col("missing").isNull(), "duplicate").when(F.size("missing") > 0, "missing value")
              .when(F.size("outside") > 0, "outlier").when(F.col("in_catalog").isNull(), "catalog")
              .when(F.col("in_bands").isNull(), "price band"))
    at_fault = (F.when(F.col("reason") == "missing value", F.col("missing")).when(F.col("reason") == "outlier", F.col("outside"))
                .otherwise(F.array().cast("array<string>")))
    return (specs.select("row_no").join(judged, "row_no", "left").join(in_catalog, "row_no", "left")
            .join(in_bands, "price_range", "left").withColumn("reason", reason).where("reason IS NOT NULL")
            .join(catalog.select("row_no", "brand", "phone"), "row_no", "left")
            .select("row_no", "brand", "phone", "reason", at_fault.alias("columns_at_fault")))


def phone_price_bands(specs: DataFrame, bands: DataFrame) -> DataFrame:
    """Each phone's price band limits by band id (an equality lookup)."""
    band = bands.select(F.col("range_id").alias("price_range"), "min_price", "max_price")
    return specs.select("row_no", "price_range").join(band, "price_range", "inner").select(
        "row_no", "price_range", "min_price", "max_price")


def feature_correlations(specs_clean: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of measurements and the price range, in one pass.

    Cleaned rows have no missing values. NULL where a column has one value
    only or holds an infinity.
    """
    features = sorted([*CLEAN_MEASUREMENTS, "price_range"])
    pairs = list(combinations(features, 2))
    found = specs_clean.agg(
        *[F.stddev_pop(c).alias(c) for c in features], *[F.covar_pop(a, b).alias(f"{a}|{b}") for a, b in pairs])
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 nan_to_null(F.try_divide(F.col(f"{a}|{b}"), F.col(a) * F.col(b))).alias("correlation"))
        for a, b in pairs])))


# Jobs over a folder of input tables.

def _specs(spark, base_dir):
    return read_table(spark, base_dir, "phone_specs")


def _catalog(spark, base_dir):
    return read_table(spark, base_dir, "phone_catalog")


def _bands(spark, base_dir):
    return read_table(spark, base_dir, "price_bands")


def _output(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return os.path.join(out_dir, name) if out_dir else shared_dir(spark, name)


def phone_specs_clean_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the specs, writes them as a headed CSV folder without row_no, returns them."""
    df = stored(phone_specs_clean(_specs(spark, base_dir)), "phone-specs-clean")
    write_csv(df, _output(spark, out_dir, "phone_specs_clean"), drop=["row_no"])
    return df


def feature_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_correlations(phone_specs_clean(_specs(spark, base_dir)))


def phone_catalog_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return phone_catalog_clean(_catalog(spark, base_dir))


def phone_dataset_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the cleaned tables, writes a headed CSV folder including row_no, returns the rows."""
    df = stored(phone_dataset(phone_specs_clean(_specs(spark, base_dir)),
                              phone_catalog_clean(_catalog(spark, base_dir)), _bands(spark, base_dir)),
                "phone-dataset")
    write_csv(df, _output(spark, out_dir, "phone_dataset"))
    return df


def phone_dataset_by_id_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    df = stored(phone_dataset_by_id(phone_specs_clean(_specs(spark, base_dir)),
                                    phone_catalog_clean(_catalog(spark, base_dir)), _bands(spark, base_dir)),
                "phone-dataset-by-id")
    write_csv(df, _output(spark, out_dir, "phone_dataset_by_id"))
    return df


def phone_dataset_dropouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return phone_dataset_dropouts(_specs(spark, base_dir), _catalog(spark, base_dir), _bands(spark, base_dir))


def phone_price_bands_job(spark, base_dir):
    return phone_price_bands(_specs(spark, base_dir), _bands(spark, base_dir))


def weight_variants_job(spark, base_dir):
    return weight_variants(_catalog(spark, base_dir))


def body_dimensions_job(spark, base_dir):
    return body_dimensions(_catalog(spark, base_dir))


def flag_duplicates_job(spark, base_dir):
    return clean.flag_duplicates(_specs(spark, base_dir), "row_no")


def drop_duplicates_job(spark, base_dir):
    return clean.drop_duplicates(_specs(spark, base_dir), "row_no")


def fill_constant_job(spark, base_dir):
    return clean.fill_constant(_specs(spark, base_dir).select("row_no", "fc"), "fc", 0.0)


def fill_backward_job(spark, base_dir):
    return clean.fill_backward(_specs(spark, base_dir).select("row_no", "ram"), "ram", "row_no")


def fill_forward_job(spark, base_dir):
    return clean.fill_forward(_specs(spark, base_dir).select("row_no", "ram"), "ram", "row_no")


def fill_median_job(spark, base_dir):
    return clean.fill_median(_specs(spark, base_dir).select("row_no", "mobile_wt"), "mobile_wt")


def fill_mean_job(spark, base_dir):
    return clean.fill_mean(_specs(spark, base_dir).select("row_no", "mobile_wt"), "mobile_wt")


def drop_null_rows_job(spark, base_dir):
    return clean.drop_null_rows(_specs(spark, base_dir))


def filter_null_rows_job(spark, base_dir):
    return clean.filter_missing(_specs(spark, base_dir), "ram")


def standardize_job(spark, base_dir):
    return clean.standardize(_specs(spark, base_dir), PHONE_MEASUREMENTS, ["row_no"])


def iqr_outlier_filter_job(spark, base_dir):
    return clean.iqr_outlier_filter(_specs(spark, base_dir), PHONE_MEASUREMENTS)


def head_rows_job(spark, base_dir, n: int = 5):
    return sampling.head_rows(_specs(spark, base_dir), n, "row_no")


def sample_rows_job(spark, base_dir, n: int = 100, seed: int = 42):
    return sampling.sample_rows(_specs(spark, base_dir), n, seed, "row_no")


def profile_shape_job(spark, base_dir):
    return profile.profile_shape(_specs(spark, base_dir))


def profile_null_counts_job(spark, base_dir):
    return profile.profile_null_counts(_specs(spark, base_dir))


def count_unique_job(spark, base_dir):
    return profile.count_unique(_specs(spark, base_dir))


def profile_describe_job(spark, base_dir):
    specs = _specs(spark, base_dir)
    return profile.profile_describe(spark, specs, [c for c in specs.columns if c != "row_no"])


def quantiles_iqr_job(spark, base_dir):
    return profile.quantiles_iqr(spark, _specs(spark, base_dir), PHONE_MEASUREMENTS)


def quantiles_approx_job(spark, base_dir):
    q = approx_quantiles(_specs(spark, base_dir), PHONE_MEASUREMENTS, [0.25, 0.5, 0.75])
    return q.select("column_name", F.col("n").cast("long").alias("n"),
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def boxplot_stats_job(spark, base_dir):
    return profile.boxplot_stats(spark, _specs(spark, base_dir), PHONE_MEASUREMENTS)
