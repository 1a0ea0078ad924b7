"""Type-2 history (slowly changing dimension) on plain Parquet.

A history holds one row per version of each key: the source columns plus
``scd_id`` (text unique per version), ``updated_at``, ``valid_from`` and
``valid_to`` (NULL while the version is open). Each snapshot run compares
the source with the open versions on chosen columns, NULL-safely:

* a new key opens a version;
* a changed key closes its open version at the run instant and opens another;
* an unchanged key does nothing;
* a key absent from the source stays open, or is closed with
  ``close_missing=True`` (hard deletes);
* a key occurring more than once in a run's source is skipped in that run
  and reported.

``history_store`` keeps such a history on storage from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _version_id(key: str, at) -> F.Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), at.cast("string")))


def new_versions(source: DataFrame, key: str, run_at) -> DataFrame:
    """Open versions for every source row, stamped with the run instant."""
    at = F.lit(run_at).cast("timestamp_ntz")
    return source.select(
        *source.columns,
        _version_id(key, at).alias("scd_id"),
        at.alias("updated_at"), at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_apply(history: DataFrame | None, source: DataFrame, run_at: str, key: str,
               check: list[str], close_missing: bool = False) -> tuple[DataFrame, DataFrame]:
    """One snapshot run: returns (history after the run, keys skipped for repeating).

    The source is reduced to one row per key with a partial aggregate that
    also counts the key's rows, so a key repeated many times costs one row;
    the full outer join then pairs unique keys on both sides.
    """
    data_cols = source.columns
    others = [c for c in data_cols if c != key]
    per_key = source.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in others])
    skipped = per_key.where(F.col("_n") > 1).select(key, F.lit(run_at).cast("timestamp_ntz").alias("run_at"))
    if history is None:
        first = new_versions(per_key.where(F.col("_n") == 1).select(*data_cols), key, run_at)
        return first, skipped

    at = F.lit(run_at).cast("timestamp_ntz")
    closed_before = history.where(F.col("valid_to").isNotNull())
    open_now = history.where(F.col("valid_to").isNull())

    h = open_now.select(*[F.col(c).alias(f"h_{c}") for c in open_now.columns])
    s = per_key.select(*[F.col(c).alias(f"s_{c}") for c in per_key.columns])
    j = h.join(s, h[f"h_{key}"] == s[f"s_{key}"], "full_outer")

    has_h = F.col(f"h_{key}").isNotNull()
    has_s = F.col(f"s_{key}").isNotNull()
    unique_s = has_s & (F.col("s__n") == 1)
    repeated_s = has_s & (F.col("s__n") > 1)
    same = F.lit(True)
    for c in check:
        same = same & F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    changed = has_h & unique_s & ~same
    absent = has_h & ~has_s
    reopened_now = F.col("h_valid_from") == at

    def from_h(valid_to):
        return F.struct(*[F.col(f"h_{c}").alias(c) for c in data_cols],
                        F.col("h_scd_id").alias("scd_id"), F.col("h_updated_at").alias("updated_at"),
                        F.col("h_valid_from").alias("valid_from"), valid_to.alias("valid_to"))

    from_s = F.struct(*[F.col(f"s_{c}").alias(c) for c in data_cols],
                      F.md5(F.concat_ws("|", F.col(f"s_{key}").cast("string"), at.cast("string"))).alias("scd_id"),
                      at.alias("updated_at"), at.alias("valid_from"),
                      F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    open_null = F.lit(None).cast("timestamp_ntz")
    keep_open = has_h & (
        (unique_s & same) | repeated_s | (absent & F.lit(not close_missing)))
    close = (changed & ~reopened_now) | (absent & F.lit(close_missing))
    add_new = unique_s & (~has_h | ~same)

    rows = F.array_compact(F.array(
        F.when(keep_open, from_h(open_null)),
        F.when(close, from_h(at)),
        F.when(add_new, from_s),
    ))
    touched = j.select(F.explode(rows).alias("v")).select("v.*")
    return closed_before.unionByName(touched), skipped


def as_of(history: DataFrame, at: str) -> DataFrame:
    """Versions valid at ``at``: valid_from <= at and (valid_to NULL or at < valid_to)."""
    t = F.lit(at).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def scd2_backfill(snapshots: DataFrame, run_col: str, at_col: str, key: str,
                  check: list[str]) -> tuple[DataFrame, DataFrame]:
    """The history after a whole series of snapshot runs, computed in one pass.

    ``snapshots`` holds every run's source rows, tagged with the run number
    ``run_col`` and instant ``at_col``. Equivalent to applying the runs in
    order with ``scd2_apply`` (absent keys stay open): per key, a version
    starts at every run whose checked values differ, NULL-safely, from the
    key's previous present run, and ends where the next one starts. Keys
    repeated inside a run are skipped in that run. The windows are
    partitioned by key and hold one row per run, so no task sees more than
    the number of runs per key. Returns (history, skipped keys).
    """
    data_cols = [c for c in snapshots.columns if c not in (run_col, at_col)]
    others = [c for c in data_cols if c != key]
    per_run = snapshots.groupBy(run_col, at_col, key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in others])
    skipped = per_run.where(F.col("_n") > 1).select(key, F.col(at_col).cast("timestamp_ntz").alias("run_at"))
    present = per_run.where(F.col("_n") == 1)
    w = Window.partitionBy(key).orderBy(run_col)
    same = F.lit(True)
    for c in check:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(run_col).over(w).isNull()
    starts = present.withColumn("_start", first | ~same).where(F.col("_start"))
    at = F.col(at_col).cast("timestamp_ntz")
    history = starts.select(
        *data_cols,
        _version_id(key, at).alias("scd_id"),
        at.alias("updated_at"), at.alias("valid_from"),
        F.lead(at).over(Window.partitionBy(key).orderBy(run_col)).alias("valid_to"),
    )
    return history, skipped


def run_states(history: DataFrame, runs: list[str]) -> DataFrame:
    """Every run's history state in one table, tagged with ``run``.

    A version opened at run j belongs to the states of runs j, j+1, ...;
    in the state of run k its ``valid_to`` is kept only if it had been
    closed by then.
    """
    instants = F.array(*[F.lit(t).cast("timestamp_ntz") for t in runs])
    first = F.size(F.filter(instants, lambda t: t < F.col("valid_from"))).cast("int")
    spread = history.withColumn("run", F.explode(F.sequence(first, F.lit(len(runs) - 1))))
    at_run = F.element_at(instants, F.col("run") + 1)
    return spread.withColumn("valid_to", F.when(F.col("valid_to") <= at_run, F.col("valid_to")))
