"""The stored history, run after run, compared with histories built as a whole."""

import os
from decimal import Decimal

import pytest

from millrace.operators import history_store as store
from millrace.plans import fraud_history
from tests.test_fraud_history import _brute_force_sources, _simulate

T1, T2, T3 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"


def _source(spark, rows):
    return spark.createDataFrame(rows, "id string, v long")


def _rows(df):
    return sorted((r.id, r.v, str(r.valid_from), str(r.valid_to)) for r in df.collect())


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names}


def test_runs_go_on_from_the_stored_state(spark, scratch):
    assert store.run_next(spark, scratch, _source(spark, [("A", 1), ("B", 5), ("C", 3)]), T1, "id", ["v"])
    assert store.run_next(spark, scratch, _source(spark, [("A", 2), ("C", 8), ("C", 9), ("D", 4)]), T2, "id", ["v"])
    assert store.run_next(spark, scratch, _source(spark, []), T3, "id", ["v"], close_missing=True)
    assert _rows(store.read_history(spark, scratch, T2)) == [
        ("A", 1, T1, T2), ("A", 2, T2, "None"), ("B", 5, T1, "None"), ("C", 3, T1, "None"), ("D", 4, T2, "None")]
    assert _rows(store.read_history(spark, scratch)) == [
        ("A", 1, T1, T2), ("A", 2, T2, T3), ("B", 5, T1, T3), ("C", 3, T1, T3), ("D", 4, T2, T3)]
    changes = store.run_changes(spark, scratch, T2, "id", "v").collect()
    assert sorted((r.id, r.change, r.previous_v, r.v) for r in changes) == [("A", "changed", 1, 2), ("D", "new", None, 4)]


def test_a_repeated_run_changes_nothing(spark, scratch):
    store.run_next(spark, scratch, _source(spark, [("A", 1), ("B", 1), ("B", 2)]), T1, "id", ["v"])
    before = _files(scratch)
    assert not store.run_next(spark, scratch, _source(spark, [("A", 7), ("B", 1), ("B", 2)]), T1, "id", ["v"])
    assert _files(scratch) == before
    assert [(r.id, str(r.run_at)) for r in store.read_skipped(spark, scratch).collect()] == [("B", T1)]
    store.run_next(spark, scratch, _source(spark, [("A", 7)]), T2, "id", ["v"])
    with pytest.raises(ValueError):
        store.run_next(spark, scratch, _source(spark, [("A", 7)]), "2024-01-15 00:00:00", "id", ["v"])


def test_a_run_that_broke_off_is_run_again(spark, scratch, monkeypatch):
    store.run_next(spark, scratch, _source(spark, [("A", 1)]), T1, "id", ["v"])
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped before the run was complete")
        patch.setattr(spark, "createDataFrame", stop)
        source = spark.range(1).selectExpr("'A' AS id", "2L AS v")
        with pytest.raises(RuntimeError):
            store.run_next(spark, scratch, source, T2, "id", ["v"])
    assert _rows(store.read_history(spark, scratch)) == [("A", 1, T1, "None")]
    assert store.run_next(spark, scratch, source, T2, "id", ["v"])
    assert _rows(store.read_history(spark, scratch)) == [("A", 1, T1, T2), ("A", 2, T2, "None")]


def test_next_fraud_run_equals_the_whole_history(spark, sf0001, scratch):
    runs = fraud_history.FRAUD_HISTORY_RUNS[:16]
    whole = _simulate(_brute_force_sources(sf0001, runs), runs)
    for at in runs[-2:]:
        got = fraud_history.fraud_history_next_run_job(spark, sf0001, at, scratch)
        earlier = {row[0]: row[3] for row in whole if str(row[5]) == at}
        want = sorted((row[0], row[1], row[2], "changed" if row[0] in earlier else "new", earlier.get(row[0]), row[3])
                      for row in whole if str(row[4]) == at)
        assert sorted(tuple(row) for row in got.collect()) == want and want
    again = fraud_history.fraud_history_next_run_job(spark, sf0001, runs[-1], scratch)
    assert sorted(tuple(row) for row in again.collect()) == want
    stored = store.read_history(spark, scratch).collect()
    assert sorted((r.id, r.netamount, r.valid_from, str(r.valid_to)) for r in stored) == sorted(
        (row[0], Decimal(row[3]), row[4], str(row[5])) for row in whole)
