"""Exact and approximate quantiles of many columns at once.

Exact quantiles interpolate linearly: quantile p of the n sorted present
values sits at position h = (n - 1) p counting from 0, and equals
v[floor(h)] + (v[ceil(h)] - v[floor(h)]) * (h - floor(h)).

Spark's ``percentile`` aggregate is exact but buffers every distinct value
of a group; for a whole-table quantile that group is the whole column, held
by one task. ``exact_quantiles`` instead finds the needed ranks by
narrowing: each pass is one distributed aggregate that counts the values of
every open value range in a fixed number of bins (partial aggregation on
each executor, so skewed values cost nothing extra). Only bin counts reach
the driver, only for the bins holding a wanted rank. A range holding at most
``collect_limit`` values is ranked by a window partitioned by range, so no
task sorts more than that, and only the wanted ranks reach the driver. Each
pass shrinks the open ranges by about ``bins`` times, so a few passes
suffice.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numeric import nan_to_null


@dataclass
class ColumnStats:
    count: int
    minimum: float | None
    maximum: float | None
    mean: float | None
    std_samp: float | None
    std_pop: float | None


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, ColumnStats]:
    """Count, min, max, mean and both deviations of the present values, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"), F.stddev_samp(v).alias(f"ss{i}"), F.stddev_pop(v).alias(f"sp{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: ColumnStats(row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"], row[f"mu{i}"], row[f"ss{i}"], row[f"sp{i}"])
        for i, c in enumerate(columns)
    }


def range_stats(df: DataFrame, columns: list[str]) -> dict[str, ColumnStats]:
    """Count, min and max of the present values, in one pass (all quantiles need)."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: ColumnStats(row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"], None, None, None)
            for i, c in enumerate(columns)}


@dataclass
class _Range:
    column: str
    lo: float
    hi: float
    offset: int          # number of present values below lo
    count: int           # number of present values in [lo, hi]
    ranks: list[int] = field(default_factory=list)


def _in_range(c, r: _Range):
    return (c >= F.lit(r.lo)) & (c <= F.lit(r.hi))


def _bin_of(c, r: _Range, bins: int):
    # Infinities have bins of their own, so that the others share out a finite range.
    lo, hi = max(r.lo, -sys.float_info.max), min(r.hi, sys.float_info.max)
    # Halves keep the width finite for values near the double limits.
    half = 1.0 if math.isfinite(hi - lo) else 0.5
    scaled = F.floor((c * half - F.lit(lo * half)) / F.lit(hi * half - lo * half) * F.lit(bins))
    return (F.when(c == -math.inf, F.lit(-1)).when(c == math.inf, F.lit(bins))
            .otherwise(F.least(F.lit(bins - 1), scaled.cast("int"))))


def _exploded(df: DataFrame, ranges: list[_Range], with_bin: bool, bins: int) -> DataFrame:
    entries = []
    for i, r in enumerate(ranges):
        c = nan_to_null(F.col(r.column).cast("double"))
        fields = [F.lit(i).alias("r"), c.alias("v")]
        if with_bin:
            fields.append(_bin_of(c, r, bins).alias("bin"))
        entries.append(F.when(_in_range(c, r), F.struct(*fields)))
    columns = sorted({r.column for r in ranges})
    hits = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return df.select(*columns).select(F.explode(hits).alias("e")).select("e.*")


def exact_ranks(df: DataFrame, stats: dict[str, ColumnStats], wanted: dict[str, set[int]],
                bins: int = 4096, collect_limit: int = 8192) -> dict[tuple[str, int], float]:
    """Value at each wanted 0-based rank of each column's sorted present values."""
    found: dict[tuple[str, int], float] = {}
    open_ranges = [
        _Range(c, stats[c].minimum, stats[c].maximum, 0, stats[c].count, sorted(ranks))
        for c, ranks in wanted.items() if ranks and stats[c].count > 0
    ]
    while open_ranges:
        pending = []
        for r in open_ranges:
            if r.lo == r.hi:
                for k in r.ranks:
                    found[(r.column, k)] = r.lo
            else:
                pending.append(r)
        small = [r for r in pending if r.count <= collect_limit]
        large = [r for r in pending if r.count > collect_limit]
        if small:
            # Each small range holds at most collect_limit values: rank them in a window
            # per range and bring back only the wanted ranks.
            ranked = _exploded(df, small, False, bins).withColumn(
                "k", F.row_number().over(Window.partitionBy("r").orderBy("v")) - 1)
            wanted_rows = F.lit(False)
            for i, r in enumerate(small):
                wanted_rows = wanted_rows | ((F.col("r") == i) & F.col("k").isin([k - r.offset for k in r.ranks]))
            for row in ranked.where(wanted_rows).select("r", "k", "v").collect():
                r = small[row["r"]]
                found[(r.column, row["k"] + r.offset)] = row["v"]
        next_ranges: list[_Range] = []
        if large:
            # Running counts per range are computed in Spark (one window row per bin);
            # only the bins holding a wanted rank reach the driver.
            cells = (
                _exploded(df, large, True, bins)
                .groupBy("r", "bin")
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            )
            before = Window.partitionBy("r").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
            cells = cells.withColumn("below", F.coalesce(F.sum("n").over(before), F.lit(0)))
            holds = F.lit(False)
            for i, r in enumerate(large):
                rel = F.array(*[F.lit(k - r.offset) for k in r.ranks])
                holds = holds | ((F.col("r") == i) & F.exists(
                    rel, lambda k: (k >= F.col("below")) & (k < F.col("below") + F.col("n"))))
            for cell in cells.where(holds).collect():
                r = large[cell["r"]]
                start = r.offset + cell["below"]
                inside = [k for k in r.ranks if start <= k < start + cell["n"]]
                next_ranges.append(_Range(r.column, cell["lo"], cell["hi"], start, cell["n"], inside))
        open_ranges = next_ranges
    return found


def rank_positions(n: int, p: float) -> tuple[int, int, float]:
    h = (n - 1) * p
    lo = math.floor(h)
    hi = math.ceil(h)
    return lo, hi, h - lo


def interpolated(a: float, b: float, fraction: float) -> float:
    """The value at that fraction of the way from a to b; one infinite end gives that infinity."""
    if fraction == 0 or a == b:
        return a
    if math.isinf(a) or math.isinf(b):
        return a + b
    return a + (b - a) * fraction


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    stats: dict[str, ColumnStats] | None = None,
                    bins: int = 4096, collect_limit: int = 8192) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column's present values (NULL and NaN missing).

    Returns, per column, one value per probability; NULLs for a column with
    no present value.
    """
    stats = stats or range_stats(df, columns)
    wanted: dict[str, set[int]] = {}
    for c in columns:
        n = stats[c].count
        if n:
            ks = set()
            for p in probs:
                lo, hi, _ = rank_positions(n, p)
                ks.update((lo, hi))
            wanted[c] = ks
    values = exact_ranks(df, stats, wanted, bins, collect_limit)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = stats[c].count
        if not n:
            out[c] = [None] * len(probs)
            continue
        res = []
        for p in probs:
            lo, hi, frac = rank_positions(n, p)
            a, b = values[(c, lo)], values[(c, hi)]
            res.append(interpolated(a, b, frac))
        out[c] = res
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """One row per column: present-value count and approximate quantiles.

    Uses ``percentile_approx`` (a mergeable bounded sketch); every returned
    value is an actual value of the column and its rank error is at most
    n / accuracy. Column ``q`` holds the quantiles in the order of ``probs``.
    """
    parts = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        parts += [F.count(v).alias(f"n_{c}"), F.percentile_approx(v, probs, accuracy).alias(f"q_{c}")]
    wide = df.agg(*parts)
    stack = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"q_{c}").alias("q"))
        for c in columns
    ])
    return wide.select(F.inline(stack))
