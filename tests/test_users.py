import csv
import datetime as dt
import os
import random
import re
import threading
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from pyspark.sql import functions as F

from millrace.plans import users
from millrace.sources import users as sources
from millrace.sources.users import parse_user_files, split_lines
from millrace.streaming import users as streaming
from tests.conftest import data_root

UTC = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$")


def _accepted_by_python(base_dir):
    files = duckdb.sql(f"SELECT file_name, landed_at, content FROM '{base_dir}/user_feed.parquet'").fetchall()
    out = []
    for name, landed, content in files:
        for i, raw in enumerate(content.split("\n")):
            line = raw[:-1] if raw.endswith("\r") else raw
            if i == 0 or line == "":
                continue
            f = next(csv.reader([line]))
            if len(f) != 7 or any(x == "" for x in f) or not UTC.match(f[4]) or not re.match(r"^[+-]?[0-9]+$", f[5]):
                continue
            try:
                dob = dt.datetime.fromisoformat(f[4][:-1])
            except ValueError:
                continue
            out.append((name, i + 1, dob))
    return out


def _age(dob, at):
    years = at.year - dob.year
    if (at.month, at.day, at.time()) < (dob.month, dob.day, dob.time()):
        years -= 1
    return years


def test_ages_and_average_match_python(spark):
    for folder in ["sf0.01", "odd"]:
        base = os.path.join(data_root(), folder)
        want = _accepted_by_python(base)
        at = dt.datetime(2025, 1, 1)
        got = sorted((r.file_name, r.line_no, r.dob_date, r.age) for r in users.user_ages_job(spark, base).collect())
        assert got == sorted((n, ln, d, _age(d, at)) for n, ln, d in want)
        avg = users.average_age_as_of_job(spark, base).first()
        mean = Decimal(sum(_age(d, at) for _, _, d in want)) / Decimal(len(want))
        assert avg.user_count == len(want)
        assert avg.avg_age == mean.quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert avg.avg_age_int == int(avg.avg_age.quantize(Decimal("1"), ROUND_HALF_UP))


def test_line_rules(spark):
    # User lines made up for the test.
    header = "gender,name.title,name.first,name.last,dob.date,dob.age,nat"
    content = "\r\n".join([
        header,
        "male,Mr,Sean,O'Neil,1980-01-02T03:04:05.678Z,44,IE",
        'female,Ms,Ann,"Smith, Jr.",1990-02-28T00:00:00Z,34,US',
        'female,Ms,"Quoted ""Q""",Doe,1990-02-28T00:00:00.000Z,34,US',
        "male,Mr,,Empty,1980-01-02T03:04:05.678Z,44,IE",
        "male,Mr,Six,Fields,1980-01-02T03:04:05.678Z,44",
        "male,Mr,Bad,Date,1980-13-02T03:04:05.678Z,44,IE",
        "male,Mr,Bad,Age,1980-01-02T03:04:05.678Z,4x,IE",
        "",
    ])
    files = spark.createDataFrame([("f.csv", dt.datetime(2024, 1, 1), content), ("h.csv", dt.datetime(2024, 1, 2), header)],
                                  "file_name string, landed_at timestamp_ntz, content string")
    accepted, rejected = parse_user_files(files)
    got = sorted((r.line_no, r.name_first, r.name_last) for r in accepted.collect())
    assert got == [(2, "Sean", "O'Neil"), (3, "Ann", "Smith, Jr."), (4, 'Quoted "Q"', "Doe")]
    assert sorted(r.line_no for r in rejected.collect()) == [5, 6, 7, 8]
    assert accepted.where(F.col("file_name") == "h.csv").count() == 0


def test_ages_from_stored_births_equal_exact_ages(spark):
    # Births and landing times made up for the test, many within one minute of the year.
    rng = random.Random(1)
    moment = lambda year: dt.datetime(year, 2, 28, 23, 59) + dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 61, 5_000_000]), microseconds=rng.randrange(3))
    born = [moment(rng.randint(1950, 2004)) for _ in range(400)]
    runs = [(i + 1, moment(2024)) for i in range(12)]
    people = lambda part: spark.createDataFrame([(b, 1) for b in part], "dob_date timestamp_ntz, run_order int")
    first, second = users.birth_times(people(born[:150])), users.birth_times(people(born[150:300]))
    counts = users.add_births(users.add_births(None, first), second)
    got = users.trend_runs(spark, counts, first.union(second), people(born[300:]),
                           spark.createDataFrame(runs, "run_order int, created_at timestamp_ntz")).collect()
    assert {r.run_order: (r._sum, r._cnt) for r in got} == {i: (sum(_age(b, at) for b in born), 400) for i, at in runs}


def test_each_line_of_a_batch_is_parsed_once(spark, scratch, monkeypatch):
    # Made-up users; the second line of each file has too few fields.
    line = "male,Mr,Ann,Example,1980-05-01T00:00:00.000Z,44,XX"
    rows = [(f"f{i}", dt.datetime(2024, 1, 1, 0, i), f"header\n{line}\nmale,Mr\n{line}") for i in range(4)]
    files = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content string")
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    monkeypatch.setattr(sources, "split_lines", lambda files: split_lines(files).withColumn("line", F.udf(count)("line")))
    monkeypatch.setattr(streaming, "split_lines", sources.split_lines, raising=False)
    streaming.UserFeedSink(scratch)(files, 0)
    assert seen.value == 12
    assert spark.read.parquet(f"{scratch}/users").count() == 8
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4
    assert [r.current_avg_age for r in spark.read.parquet(f"{scratch}/age_trend").collect()] == [43] * 4


def test_steps_that_do_not_wait_for_each_other_run_side_by_side(spark):
    meeting = threading.Barrier(2, timeout=60)

    def step(rows):
        meeting.wait()
        return spark.range(rows).count()

    assert streaming.side_by_side(spark, lambda: step(2), lambda: step(3)) == [2, 3]


def test_a_small_batch_starts_few_jobs(spark, scratch):
    # Made-up users. What a small batch takes is mostly the start of its jobs, one after the other.
    line = "male,Mr,Ann,Example,1980-05-01T00:00:00.000Z,44,XX"
    sink = streaming.UserFeedSink(scratch)
    for batch in range(3):
        rows = [(f"f{batch}{i}", dt.datetime(2024, 1, 1, batch, i), f"header\n{line}\nmale,Mr" if batch < 2 else "header") for i in range(4)]
        spark.sparkContext.setJobGroup(f"{scratch}/{batch}", "batch")
        sink(spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content string"), batch)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}/1")) <= 36
    # The last batch has no users: it adds no run, and the next one goes on from the same id and average.
    assert spark.read.parquet(f"{scratch}/age_trend").count() == 8
    assert spark.read.parquet(f"{scratch}/load_log").count() == 12
    assert spark.read.parquet(f"{scratch}/state/progress/batch=2").collect() == spark.read.parquet(f"{scratch}/state/progress/batch=1").collect()
