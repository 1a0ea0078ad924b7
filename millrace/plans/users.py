"""User feed: ages, the average age at an instant, and the age trend per landed file.

Ages are completed years at an instant (``functions.time.completed_years``);
the declared ``dob.age`` field is not used. Averages are rounded half away
from zero to 1 decimal and then to a whole number, as the trend log stores
them (40.45 gives 40.5 and then 41), in exact integer arithmetic.

Age is not additive: everyone grows older with the clock, so the average at
each file's landing time is re-evaluated, never kept as a running sum. For
the runs of one batch of files it is computed as

    sum of ages at t = n * year(t) - sum of birth years - #{births later in the year than t}

over all users up to the run. Births of earlier batches are counted per minute of
the year, kept from batch to batch, and compared exactly inside the run's minute.
Births of the batch's own users are compared inside blocks of runs (see
``later_births``), so no run is paired with each of its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numeric import round_ratio_half_away, round_scaled_half_away
from millrace.functions.time import completed_years
from millrace.operators.numbering import dense_numbers
from millrace.sources.tables import read_table, spread_small_input
from millrace.sources.users import parse_user_files

AS_OF_DEFAULT = "2025-01-01 00:00:00"
# Minutes in a leap year: the birth-position histogram has one cell per minute of year.
MINUTES_OF_YEAR = 366 * 24 * 60
# Parts of a block of runs; a power of two.
BLOCK = 8
_YEAR_POSITION = "MMdd HH:mm:ss.SSSSSS"
INCREASING = "increasing"
DECREASING = "decreasing"
TREND_COLUMNS = ["run_no", "file_name", "created_at", "current_avg_age", "previous_avg_age", "trend", "message"]


def user_ages(users: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    at = F.lit(as_of).cast("timestamp_ntz")
    return users.select("file_name", "line_no", "dob_date", completed_years(F.col("dob_date"), at).alias("age"))


def rounded_average(sum_col, count_col):
    """(avg to 1 decimal as decimal(5,1), that rounded to a whole number as int), half away from zero."""
    tenths = round_ratio_half_away(sum_col, count_col, 1)
    return ((tenths.cast("decimal(6,0)") * F.lit(0.1).cast("decimal(2,1)")).cast("decimal(5,1)"),
            round_scaled_half_away(tenths, 1).cast("int"))


def average_age(users: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """One row (none without users): user_count, avg_age decimal(5,1), avg_age_int."""
    at = F.lit(as_of).cast("timestamp_ntz")
    agg = users.agg(F.count(F.lit(1)).alias("user_count"),
                    F.sum(completed_years(F.col("dob_date"), at).cast("long")).alias("_s"))
    avg1, avg0 = rounded_average(F.col("_s"), F.col("user_count"))
    return agg.where(F.col("user_count") > 0).select(
        F.col("user_count").cast("long"), avg1.alias("avg_age"), avg0.alias("avg_age_int"))


def number_users(users: DataFrame, start: int = 1) -> DataFrame:
    """Ids start, start + 1, ... in (created_at, file_name, line_no) order."""
    return dense_numbers(users, ["created_at", "file_name", "line_no"], "id", start)


def _minute_of_year(ts):
    day = F.dayofyear(F.make_date(F.lit(2000), F.month(ts), F.dayofmonth(ts))) - 1
    return (day * 1440 + F.hour(ts) * 60 + F.minute(ts)).cast("int")


def birth_times(users: DataFrame) -> DataFrame:
    """Each user's birth as minute of the year, exact place in the year, and year, each partition ordered by minute.

    Files stored in this order can be read for one minute's births without the others.
    """
    born = F.col("dob_date")
    return users.select(_minute_of_year(born).alias("minute"), F.date_format(born, _YEAR_POSITION).alias("place"),
                        F.year(born).alias("year")).sortWithinPartitions("minute")


def add_births(counts: DataFrame | None, births: DataFrame) -> DataFrame:
    """Users and sum of birth years per minute of the year, with more births added. At most ``MINUTES_OF_YEAR`` rows."""
    more = births.groupBy("minute").agg(F.count(F.lit(1)).alias("users"), F.sum(F.col("year").cast("long")).alias("years"))
    if counts is None:
        return more
    return counts.select(more.columns).unionByName(more).groupBy("minute").agg(
        F.sum("users").alias("users"), F.sum("years").alias("years"))


def _blocks(df: DataFrame, order: str, levels: int) -> DataFrame:
    """Each row once per level, with its block there and its digit: which of the block's ``BLOCK`` parts it is in."""
    bits = BLOCK.bit_length() - 1
    return df.selectExpr("*", f"explode(sequence(0, {levels - 1})) AS level").selectExpr(
        "*", f"int(shiftright({order}, (level + 1) * {bits})) AS block", f"int(shiftright({order}, level * {bits}) & {BLOCK - 1}) AS digit")


def later_births(births: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, the births later in the year than it, in the parts of its blocks that come before its own.

    The users of all runs below some number fill whole parts of one block per
    level, as the numbers below 345 are those below 300, from 300 to below 340,
    and from 340 to below 345. So each user and each run stand in one block per
    level, and one pass over a block, latest place first, counts for all its runs.
    The counts come as one row per run and block, to be added up.
    """
    both = births.select("level", "block", "digit", "place").unionByName(
        runs.where("digit > 0").select("level", "block", "digit", "place", "run_order"), allowMissingColumns=True)
    # At the same place the run comes first: a birthday at that very moment has been reached.
    later = ("PARTITION BY level, block ORDER BY place DESC, run_order ASC NULLS LAST "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    counts = [f"count_if(run_order IS NULL AND digit < {part}) OVER ({later})" for part in range(1, BLOCK)]
    return both.selectExpr("run_order", "digit", f"array({', '.join(counts)}) AS _parts").where("run_order IS NOT NULL").selectExpr(
        "run_order", "element_at(_parts, digit) AS _later")


def births_in_later_minutes(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, the counted births in the minutes of the year after its own ``minute``."""
    both = counts.select("minute", "users").unionByName(runs.select("minute", "run_order"), allowMissingColumns=True)
    # In the same minute the run comes first, so that minute's births are not among those above it.
    above = "ORDER BY minute DESC, run_order ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return both.selectExpr("run_order", f"coalesce(sum(users) OVER ({above}), 0) AS _later").where("run_order IS NOT NULL")


def trend_runs(spark: SparkSession, counts: DataFrame | None, births: DataFrame | None, batch_users: DataFrame,
               runs: DataFrame) -> DataFrame:
    """Sum of ages and user count at each run of a batch.

    ``counts`` and ``births`` hold the users of earlier batches, as
    ``add_births`` and ``birth_times`` give them; of the births only those in
    the minutes of the runs are read. ``batch_users``: this batch's users with
    ``run_order`` of their file. ``runs``: one row per run with ``run_order``,
    from 1, and ``created_at``. Returns runs plus ``_sum`` and ``_cnt``.

    What adds to a run's sum is gathered under its ``run_order`` in one
    grouping, so the parts need not be joined with each other.
    """
    t = F.col("created_at")
    q = runs.select("run_order", _minute_of_year(t).alias("minute"), F.date_format(t, _YEAR_POSITION).alias("place"))
    known = q.selectExpr("max(run_order) AS last", "min(minute) AS low", "max(minute) AS high").first()
    if known["last"] is None:
        return runs.selectExpr("*", "0L AS _sum", "0L AS _cnt")

    levels = max(1, -(-(known["last"] + 1).bit_length() // (BLOCK.bit_length() - 1)))
    mine = batch_users.selectExpr("run_order", "year(dob_date) AS year", f"date_format(dob_date, '{_YEAR_POSITION}') AS place")
    people = _blocks(mine, "run_order", levels).select("level", "block", "digit", "place")
    asking = _blocks(q, "(run_order + 1)", levels).select("run_order", "level", "block", "digit", "place")
    parts = runs.selectExpr("run_order", "struct(*) AS _run").unionByName(
        mine.selectExpr("run_order", "1L AS _n", "bigint(year) AS _y"), allowMissingColumns=True)
    if counts is not None:
        # Earlier users come before the first run.
        parts = parts.unionByName(counts.selectExpr("0 AS run_order", "users AS _n", "years AS _y"), allowMissingColumns=True).unionByName(
            births_in_later_minutes(counts, q), allowMissingColumns=True)
        # Earlier users born in a run's minute: a block of its own for each minute.
        same_minute = births.where(f"minute BETWEEN {known['low']} AND {known['high']}").join(q.select("minute"), "minute", "left_semi")
        people = people.union(same_minute.selectExpr("-1", "minute", "0", "place"))
        asking = asking.union(q.selectExpr("run_order", "-1", "minute", "1", "place"))
    so_far = "OVER (ORDER BY run_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        parts.unionByName(later_births(people, asking), allowMissingColumns=True)
        .groupBy("run_order").agg(F.expr("max(_run) AS _run"), F.expr("sum(_n) AS _n"), F.expr("sum(_y) AS _y"),
                                  F.expr("coalesce(sum(_later), 0) AS _later"))
        .selectExpr("_run", "_later", f"sum(_n) {so_far} AS _cnt", f"sum(_y) {so_far} AS _years")
        .where("_run IS NOT NULL")
        .selectExpr("_run.*", "coalesce(_cnt * year(_run.created_at) - _years - _later, 0) AS _sum", "coalesce(_cnt, 0) AS _cnt")
    )


def trend_rows(runs_with_sums: DataFrame, first_run_no: int, previous_avg: int) -> DataFrame:
    """Trend log rows for one batch's runs, continuing from the last logged run."""
    _, current = rounded_average(F.col("_sum"), F.col("_cnt"))
    w = Window.orderBy("run_order")
    with_cur = runs_with_sums.withColumn("current_avg_age", current)
    prev = F.coalesce(F.lag("current_avg_age").over(w), F.lit(previous_avg)).cast("int")
    trend = F.when(F.col("current_avg_age") > F.col("previous_avg_age"), F.lit(INCREASING)).otherwise(F.lit(DECREASING))
    return (
        with_cur.withColumn("previous_avg_age", prev)
        .withColumn("run_no", (F.row_number().over(w) + F.lit(first_run_no - 1)).cast("long"))
        .withColumn("trend", trend)
        .withColumn("message", F.concat(F.lit("User age is "), F.col("trend"), F.lit("!")))
    )


# Jobs over a folder of input tables.

def _accepted(spark, base_dir):
    accepted, _ = parse_user_files(spread_small_input(read_table(spark, base_dir, "user_feed")))
    return accepted


def user_ages_job(spark: SparkSession, base_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return user_ages(_accepted(spark, base_dir), as_of)


def average_age_as_of_job(spark: SparkSession, base_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return average_age(_accepted(spark, base_dir), as_of)
