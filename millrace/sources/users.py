"""Landed user CSV files: split into lines, parse, validate, quarantine.

A file's first line is its header and is skipped; lines end in LF or CRLF;
empty lines are ignored; ``line_no`` is the physical line number counting
the header as 1. Fields are comma-separated; a double-quoted field may hold
commas, a doubled quote inside it is one quote (``from_csv`` with quote and
escape both '"'). A line is accepted when it has exactly 7 fields, none
empty, ``dob.date`` an ISO-8601 UTC instant and ``dob.age`` an integer;
other lines are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["gender", "name_title", "name_first", "name_last", "dob_date", "dob_age", "nat"]
LINE_SCHEMA = ", ".join(f"{f} string" for f in FIELDS) + ", _bad string"
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}

# ISO-8601 instant in UTC: date, 'T', time with optional fraction, 'Z'.
UTC_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
INTEGER = r"^[+-]?[0-9]+$"

USER_COLUMNS = ["gender", "name_title", "name_first", "name_last", "dob_date", "dob_age", "nat",
                "created_at", "file_name", "line_no"]


def split_lines(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per non-empty data line: file_name, landed_at, line_no, line."""
    lines = files.select("file_name", "landed_at", F.posexplode(F.split(F.col(content), "\n")).alias("_i", "_raw"))
    return lines.select(
        "file_name", "landed_at", (F.col("_i") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_raw", "\r$", "").alias("line"),
    ).where((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed fields, typed birth date and age, and a reason (NULL when accepted)."""
    rec = F.from_csv(F.col("line"), LINE_SCHEMA, CSV_OPTIONS)
    parsed = lines.select("file_name", "landed_at", "line_no", "line", rec.alias("r"))
    empty = F.lit(False)
    for f in FIELDS:
        empty = empty | F.coalesce(F.col(f"r.{f}"), F.lit("")).__eq__("")
    date_text = F.col("r.dob_date")
    local = F.regexp_replace(date_text, "Z$", "")
    dob = F.when(date_text.rlike(UTC_INSTANT), local.try_cast("timestamp_ntz"))
    age = F.when(F.col("r.dob_age").rlike(INTEGER), F.col("r.dob_age").try_cast("int"))
    reason = (
        F.when(F.col("r._bad").isNotNull(), F.lit("not 7 fields"))
        .when(empty, F.lit("empty field"))
        .when(dob.isNull(), F.lit("dob.date not an ISO-8601 UTC instant"))
        .when(age.isNull(), F.lit("dob.age not an integer"))
    )
    return parsed.select(
        "file_name", "landed_at", "line_no", "line",
        *[F.col(f"r.{f}").alias(f) for f in FIELDS if f not in ("dob_date", "dob_age")],
        dob.alias("dob_date"), age.alias("dob_age"), reason.alias("reason"),
    )


def accepted_users(parsed: DataFrame) -> DataFrame:
    """Accepted rows without ids: the user columns, created_at being the file's landing time."""
    return parsed.where(F.col("reason").isNull()).select(
        "gender", "name_title", "name_first", "name_last", "dob_date", "dob_age", "nat",
        F.col("landed_at").alias("created_at"), "file_name", "line_no")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def parse_user_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted users, quarantined lines); every data line lands in exactly one."""
    parsed = parse_lines(split_lines(files))
    return accepted_users(parsed), rejected_lines(parsed)
