"""Fraud loss kept current while orders stream in against the static customer table.

Orders are read as a stream of Parquet files with an explicit schema.
Copies of an order are identical, landing time included, so an order is known
by (orderid, loaded_at). Each batch stores its new orders with the checkpoint,
and a later batch looks its own up among those that landed in the same span
of time. So an order that lands late still counts, a copy never does, and no
batch reads or holds all earlier orders.

The loss per (order date, country), small by construction (dates x
countries), is that of the batch before plus the new orders'. It is written
whole after every batch to that batch's folder; the latest folder is the
current table. A repeated batch writes the same folders again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.cards import card_is_valid
from millrace.plans.fraud import AMOUNT_SUM_TYPE, loss_id
from millrace.streaming.files import NEVER_EXPIRES

ORDER_SCHEMA = ("orderid bigint, orderdate date, customerid bigint, netamount decimal(12,2), "
                "tax decimal(12,2), totalamount decimal(12,2), loaded_at timestamp_ntz")


KEY = ["orderid", "loaded_at"]
STORED_SCHEMA = "orderid bigint, loaded_at timestamp_ntz, orderdate date, customerid bigint, netamount decimal(12,2)"


class FraudLossSink:
    """``foreachBatch`` handler writing the batch's new orders and the current fraud loss."""

    def __init__(self, customers: DataFrame, out_dir: str, orders_dir: str):
        self.invalid = customers.select("customerid", "country", card_is_valid(F.col("creditcard")).alias("isvalid")) \
            .where(F.col("isvalid") == F.lit(False)).select("customerid", "country").persist()
        self.out_dir = out_dir
        self.orders_dir = orders_dir

    def new_orders(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's orders, each once, without those of earlier batches."""
        orders = batch.select(*KEY, "orderdate", "customerid", "netamount").dropDuplicates(KEY)
        if not batch_id:
            return orders
        landed = F.col("loaded_at")
        span = batch.agg(F.min(landed).alias("first"), F.max(landed).alias("last")).first()
        known = batch.sparkSession.read.schema(STORED_SCHEMA + ", batch long").parquet(self.orders_dir).where(
            (F.col("batch") < batch_id) & (landed.between(F.lit(span["first"]), F.lit(span["last"])) | landed.isNull()))
        known = known.select(*[F.col(c).alias(f"_{c}") for c in KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
        return orders.join(known, same, "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = os.path.join(self.orders_dir, f"batch={batch_id}")
        self.new_orders(batch, batch_id).write.mode("overwrite").parquet(folder)
        loss = (
            spark.read.schema(STORED_SCHEMA).parquet(folder)
            .groupBy("customerid", "orderdate").agg(F.sum("netamount").alias("netamount"))
            .join(self.invalid, "customerid", "inner")
            .select("orderdate", "country", F.col("netamount").cast(AMOUNT_SUM_TYPE).alias("netamount"))
        )
        if batch_id:
            before = spark.read.parquet(os.path.join(self.out_dir, f"batch={batch_id - 1}"))
            loss = loss.unionByName(before.select(loss.columns))
        current = loss.groupBy("orderdate", "country").agg(F.sum("netamount").cast(AMOUNT_SUM_TYPE).alias("netamount"))
        current.select(loss_id(F.col("orderdate"), F.col("country")).alias("id"), "orderdate", "country", "netamount") \
            .write.mode("overwrite").parquet(os.path.join(self.out_dir, f"batch={batch_id}"))


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table written by the most recent batch."""
    batches = spark.read.parquet(out_dir)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == last).drop("batch")


def run_fraud_loss_stream(spark: SparkSession, orders_dir: str, customers: DataFrame, out_dir: str,
                          checkpoint_dir: str, pattern: str = "*", max_files: int = 1,
                          available_now: bool = True, processing_time: str = "1 minute"):
    """Start (and, with ``available_now``, finish) the streaming fraud loss."""
    orders = (
        spark.readStream.schema(ORDER_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", NEVER_EXPIRES)
        .parquet(f"{orders_dir.rstrip('/')}/{pattern}")
    )

    sink = FraudLossSink(customers, out_dir, os.path.join(checkpoint_dir, "orders"))
    writer = orders.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        try:
            query.awaitTermination()
        finally:
            sink.invalid.unpersist()
    return query
