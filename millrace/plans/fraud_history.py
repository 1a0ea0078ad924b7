"""History of the fraud loss as orders land and cards are corrected.

Each snapshot run at instant T sees the orders that had landed before T
(``loaded_at < T``) and each buyer's card as of T: the latest correction
before T (ties go to the higher update id; a NULL card is allowed), else the
card stored with the customer. The loss per (order date, country) of every
run is then merged into a type-2 history keyed by ``id``, checking
``netamount``.

The sources of all runs are computed in one distributed job
(``fraud_loss_snapshots``), and the history of all runs in one more pass
(``scd2_backfill``); the run-by-run merge is kept for monthly operation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.cards import card_is_valid
from millrace.functions.time import ts_literal
from millrace.operators.history import as_of, run_states, scd2_backfill
from millrace.operators.history_store import complete_runs, run_changes, run_next, run_snapshots, start_history
from millrace.plans.fraud import AMOUNT_SUM_TYPE, loss_id
from millrace.session import shared_dir
from millrace.sources.tables import read_table

LOSS_COLUMNS = ["id", "orderdate", "country", "netamount"]


def monthly_instants(first: str, last: str) -> list[str]:
    """First-of-month instants 'YYYY-MM-01 00:00:00' from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}-01 00:00:00")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Monthly snapshot runs of the fraud-loss history.
FRAUD_HISTORY_RUNS = monthly_instants("2023-02-01", "2025-04-01")


def _first_run(ts_col: str, runs: list[str]):
    """Index of the first run instant strictly after ``ts_col`` (len(runs) when none)."""
    instants = F.array(*[ts_literal(t) for t in runs])
    return F.size(F.filter(instants, lambda t: t <= F.col(ts_col))).cast("int")


def fraud_loss_snapshots(orders: DataFrame, customers: DataFrame, card_updates: DataFrame,
                         runs: list[str]) -> DataFrame:
    """The fraud loss seen by every run: run, run_at and the loss columns.

    Distinct orders are summed per (buyer, date, first run that sees them)
    and joined to the run ranges in which the buyer's card is invalid. Each
    such pair adds its amount from the later of the two starts and removes
    it after the range ends; the changes are summed per (date, country, run)
    and carried forward with a running sum over at most two rows per run and
    key, then spread over the runs until the key's next change. The work
    grows with buyer-days and keys, never with orders times runs.
    """
    n = len(runs)
    last = F.lit(n - 1)
    dedup = orders.groupBy("orderid").agg(
        *[F.any_value(c).alias(c) for c in ("orderdate", "customerid", "netamount")],
        F.min("loaded_at").alias("loaded_at"))
    daily = (
        dedup.where(F.col("customerid").isNotNull())
        .withColumn("r0", _first_run("loaded_at", runs))
        .where(F.col("r0") < n)
        .groupBy("customerid", "orderdate", "r0")
        .agg(F.sum("netamount").alias("amount"), F.count(F.lit(1)).alias("orders"))
    )

    base = customers.select("customerid", "creditcard", F.lit(0).alias("from_run"), F.lit(0).alias("prio"))
    corrections = (
        card_updates.join(customers.select("customerid"), "customerid", "left_semi")
        .withColumn("from_run", _first_run("updated_at", runs))
        .where(F.col("from_run") < n)
        .groupBy("customerid", "from_run")
        .agg(F.max_by("creditcard", F.struct("updated_at", "update_id")).alias("creditcard"))
        .withColumn("prio", F.lit(1))
    )
    per_run = (
        base.unionByName(corrections)
        .groupBy("customerid", "from_run")
        .agg(F.max_by("creditcard", "prio").alias("creditcard"))
    )
    nxt = Window.partitionBy("customerid").orderBy("from_run")
    invalid_ranges = (
        per_run.withColumn("to_run", F.coalesce(F.lead("from_run").over(nxt) - 1, last))
        .where(card_is_valid(F.col("creditcard")) == F.lit(False))
        .join(customers.select("customerid", "country"), "customerid")
        .select("customerid", "country", "from_run", "to_run")
    )
    spans = (
        daily.join(invalid_ranges, "customerid", "inner")
        .where(F.col("r0") <= F.col("to_run"))
        .select("orderdate", "country", "amount", "orders",
                F.greatest("r0", "from_run").alias("start"), (F.col("to_run") + 1).alias("stop"))
    )
    changes = spans.select("orderdate", "country", F.col("start").alias("run"), "amount", "orders").unionByName(
        spans.where(F.col("stop") < n).select(
            "orderdate", "country", F.col("stop").alias("run"),
            (-F.col("amount")).alias("amount"), (-F.col("orders")).alias("orders")))
    per_key_run = changes.groupBy("orderdate", "country", "run").agg(
        F.sum("amount").alias("amount"), F.sum("orders").alias("orders"))
    w = Window.partitionBy("orderdate", "country").orderBy("run")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_key_run.select(
        "orderdate", "country", "run",
        F.sum("amount").over(running).alias("netamount"),
        F.sum("orders").over(running).alias("orders"),
        F.coalesce(F.lead("run").over(w), F.lit(n)).alias("next_run"),
    )
    instants = F.array(*[ts_literal(t) for t in runs])
    return (
        states.where(F.col("orders") > 0)
        .select("orderdate", "country", "netamount",
                F.explode(F.sequence("run", F.col("next_run") - 1)).alias("run"))
        .select("run", F.element_at(instants, F.col("run") + 1).alias("run_at"),
                loss_id(F.col("orderdate"), F.col("country")).alias("id"), "orderdate", "country",
                F.col("netamount").cast(AMOUNT_SUM_TYPE).alias("netamount"))
    )


def fraud_history(spark: SparkSession, orders: DataFrame, customers: DataFrame, card_updates: DataFrame,
                  runs: list[str], out_dir: str, one_pass: bool = True) -> tuple[DataFrame, DataFrame]:
    """Type-2 history of the fraud loss over the runs; returns (history, skipped ids).

    ``one_pass`` rebuilds the history of all runs at once (``scd2_backfill``)
    and writes it, the state after each run (``history/after_run/run=k``)
    and the skipped ids under ``out_dir``;
    otherwise the runs are merged one by one (``run_snapshots``), each
    writing its history, as a monthly job does.
    """
    snapshots = fraud_loss_snapshots(orders, customers, card_updates, runs)
    if one_pass:
        sources = snapshots.select("run", "run_at", *LOSS_COLUMNS).persist()
        history, skipped = scd2_backfill(sources, "run", "run_at", "id", ["netamount"])
        path = os.path.join(out_dir, "history", "final")
        history.write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
        # One task per run: a run's state is bounded by order dates x countries.
        run_states(history, runs).repartition("run").write.mode("overwrite").partitionBy("run").parquet(
            os.path.join(out_dir, "history", "after_run"))
        skipped.write.mode("overwrite").parquet(os.path.join(out_dir, "skipped"))
        sources.unpersist()
        return history, spark.read.parquet(os.path.join(out_dir, "skipped"))
    sources_path = os.path.join(out_dir, "sources")
    snapshots.repartition("run").write.mode("overwrite").partitionBy("run").parquet(sources_path)
    sources = spark.read.parquet(sources_path)
    per_run = [(at, sources.where(F.col("run") == k).select(*LOSS_COLUMNS)) for k, at in enumerate(runs)]
    return run_snapshots(spark, per_run, "id", ["netamount"], os.path.join(out_dir, "history"))


def _inputs(spark, base_dir):
    return (
        read_table(spark, base_dir, "shop_orders").select("orderid", "orderdate", "customerid", "netamount", "loaded_at"),
        read_table(spark, base_dir, "shop_customers").select("customerid", "country", "creditcard"),
        read_table(spark, base_dir, "card_updates").select("update_id", "customerid", "creditcard", "updated_at"),
    )


def fraud_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "fraud_history")
    history, _ = fraud_history(spark, *_inputs(spark, base_dir), FRAUD_HISTORY_RUNS, out)
    return history


def fraud_history_as_of_job(spark: SparkSession, base_dir: str, at: str = "2024-06-15 00:00:00",
                            out_dir: str | None = None) -> DataFrame:
    history = fraud_history_job(spark, base_dir, out_dir)
    return as_of(history, at).select(*LOSS_COLUMNS, "valid_from")


def stale_losses(history: DataFrame, current: DataFrame) -> DataFrame:
    """Versions still open although the current fraud loss no longer has their id."""
    return (
        history.where(F.col("valid_to").isNull()).join(current.select("id"), "id", "left_anti")
        .select(*LOSS_COLUMNS, "valid_from")
    )


def stale_losses_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Losses that the history shows as current although corrected cards have removed them."""
    current = fraud_loss_snapshots(*_inputs(spark, base_dir), FRAUD_HISTORY_RUNS[-1:])
    return stale_losses(fraud_history_job(spark, base_dir, out_dir), current)


def start_stored_history(spark: SparkSession, base_dir: str, before: str, history_dir: str) -> None:
    """Build the history of all monthly runs before the instant ``before`` in one pass, and store it to go on from."""
    runs = [at for at in FRAUD_HISTORY_RUNS if at < before]
    snapshots = fraud_loss_snapshots(*_inputs(spark, base_dir), runs).select("run", "run_at", *LOSS_COLUMNS)
    start_history(*scd2_backfill(snapshots, "run", "run_at", "id", ["netamount"]), history_dir, runs[-1])


def run_month(spark: SparkSession, base_dir: str, run_at: str, history_dir: str) -> DataFrame:
    """Continue the stored history by the run at ``run_at``; returns the losses that this run added or restated.

    A run that was completed before changes nothing and returns the same rows.
    """
    source = fraud_loss_snapshots(*_inputs(spark, base_dir), [run_at]).select(*LOSS_COLUMNS)
    run_next(spark, history_dir, source, run_at, "id", ["netamount"])
    return run_changes(spark, history_dir, run_at, "id", "netamount").select(
        "id", "orderdate", "country", "change", "previous_netamount", "netamount")


def fraud_history_next_run_job(spark: SparkSession, base_dir: str, run_at: str = "2024-04-01 00:00:00",
                               history_dir: str | None = None) -> DataFrame:
    """One monthly run on top of the history in ``history_dir``, which is built from the runs before if there is none."""
    path = history_dir or shared_dir(spark, "fraud_history")
    if not complete_runs(spark, path):
        start_stored_history(spark, base_dir, run_at, path)
    return run_month(spark, base_dir, run_at, path)
