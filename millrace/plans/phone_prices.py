"""Predicting a phone's price range from its measurements.

Phones are dealt into folds by row number. Each fold is predicted by a
multinomial logistic regression that has learned from the other folds, so no
phone is predicted by a model that has seen it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.phones import CLEAN_MEASUREMENTS, phone_specs_clean
from millrace.sources.sinks import stored
from millrace.sources.tables import read_table

FOLDS = 5
#: The penalty is half of this times the sum of squared weights.
REGULARIZATION = 0.01
MAX_ITERATIONS = 1000
TOLERANCE = 1e-9


def _scaled(learning: DataFrame) -> list[Column]:
    """The measurements at mean 0 and deviation 1 over the learning rows; a constant one becomes 0, which has no effect."""
    found = learning.agg(*(F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation"),
                                    (F.min(c) < F.max(c)).alias("varies")).alias(c) for c in CLEAN_MEASUREMENTS)).first()
    return [((F.col(c) - found[c].mean) / found[c].deviation if found[c].varies else F.lit(0.0)).alias(c)
            for c in CLEAN_MEASUREMENTS]


def _predict_fold(phones: DataFrame, fold: int) -> DataFrame:
    """The fold's phones with ``chances``, an array of (probability, range) for the ranges of the learning rows."""
    own = F.pmod("row_no", F.lit(FOLDS)) == fold
    learning, asked = phones.where(~own), phones.where(own)
    ranges = sorted(row.price_range for row in learning.select("price_range").distinct().collect())
    if len(ranges) < 2:
        chances = F.array(*(F.struct(F.lit(1.0).alias("chance"), F.lit(r).alias("range")) for r in ranges))
        return asked.select("row_no", "price_range", chances.cast("array<struct<chance:double,range:int>>").alias("chances"))
    label = (F.array_position(F.array(*map(F.lit, ranges)), F.col("price_range")) - 1).cast("double")
    scaled = _scaled(learning)
    features = VectorAssembler(inputCols=CLEAN_MEASUREMENTS, outputCol="features")
    model = LogisticRegression(family="multinomial", regParam=REGULARIZATION, standardization=False,
                               maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
        features.transform(learning.select(label.alias("label"), *scaled)))
    found = model.transform(features.transform(asked.select("row_no", "price_range", *scaled)))
    chances = F.arrays_zip(vector_to_array("probability").alias("chance"), F.array(*map(F.lit, ranges)).alias("range"))
    return found.select("row_no", "price_range", chances.cast("array<struct<chance:double,range:int>>").alias("chances"))


def predict_price_ranges(phones: DataFrame) -> DataFrame:
    """Each cleaned phone with its own range's probability, and the likeliest range with its probability.

    A range that no learning row has gets probability 0. Without learning
    rows there is no prediction, and the three columns are NULL.
    """
    chances = reduce(DataFrame.unionByName, (_predict_fold(phones, fold) for fold in range(FOLDS)))
    best = F.array_max("chances")
    own = F.aggregate("chances", F.lit(0.0), lambda total, x: total + F.when(x["range"] == F.col("price_range"), x["chance"]).otherwise(0.0))
    return chances.select("row_no", "price_range", F.when(F.size("chances") > 0, own).alias("actual_probability"),
                          best["range"].alias("predicted_range"), best["chance"].alias("predicted_probability"))


def price_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    specs = phone_specs_clean(read_table(spark, base_dir, "phone_specs"))
    return predict_price_ranges(stored(specs.select("row_no", "price_range", *CLEAN_MEASUREMENTS), "phones-to-predict"))
