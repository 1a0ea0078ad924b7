import datetime as dt
from decimal import Decimal

import duckdb

from millrace.plans import fraud, fraud_history
from millrace.operators.history import as_of
from millrace.operators.history_store import read_history


def _brute_force_sources(base_dir, runs):
    """Per run, the fraud loss recomputed from scratch with DuckDB."""
    con = duckdb.connect()
    for t in ["shop_orders", "shop_customers", "card_updates"]:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    out = {}
    for at in runs:
        sql = fraud.FRAUD_LOSS_SQL.replace(
            "FROM shop_orders", f"FROM shop_orders WHERE loaded_at < TIMESTAMP '{at}'"
        ).replace(
            "FROM shop_customers",
            f"""FROM (SELECT c.customerid, c.country,
                       CASE WHEN u.customerid IS NULL THEN c.creditcard ELSE u.creditcard END AS creditcard
                     FROM shop_customers c LEFT JOIN (
                       SELECT customerid, arg_max(creditcard, (updated_at, update_id)) AS creditcard
                       FROM card_updates WHERE updated_at < TIMESTAMP '{at}' GROUP BY customerid) u
                     ON c.customerid = u.customerid)""")
        out[at] = {r[0]: r[1:] for r in con.execute(f"SELECT id, orderdate, country, netamount FROM ({sql})").fetchall()}
    return out


def _simulate(sources, runs):
    history = []  # [id, orderdate, country, netamount, valid_from, valid_to]
    open_by_id = {}
    for at in runs:
        t = dt.datetime.fromisoformat(at)
        for key, (d, c, amount) in sources[at].items():
            cur = open_by_id.get(key)
            if cur is None:
                row = [key, d, c, amount, t, None]
                history.append(row)
                open_by_id[key] = row
            elif cur[3] != amount:
                cur[5] = t
                row = [key, d, c, amount, t, None]
                history.append(row)
                open_by_id[key] = row
    return history


def test_fraud_history_equals_brute_force(spark, sf0001, scratch):
    runs = fraud_history.FRAUD_HISTORY_RUNS
    got = fraud_history.fraud_history_job(spark, sf0001, scratch)
    rows = sorted((r.id, r.orderdate, r.country, r.netamount, r.valid_from, r.valid_to) for r in got.collect())
    want = sorted(tuple(r) for r in _simulate(_brute_force_sources(sf0001, runs), runs))
    assert rows == want
    assert got.where("valid_to IS NULL").groupBy("id").count().where("count > 1").count() == 0
    assert got.select("scd_id").distinct().count() == got.count()
    at = as_of(got, "2024-06-15 00:00:00")
    assert at.groupBy("id").count().where("count > 1").count() == 0


def test_one_pass_equals_run_by_run(spark, sf001, scratch):
    runs = fraud_history.FRAUD_HISTORY_RUNS
    inputs = fraud_history._inputs(spark, sf001)
    one, _ = fraud_history.fraud_history(spark, *inputs, runs, scratch + "/a", one_pass=True)
    many, _ = fraud_history.fraud_history(spark, *inputs, runs, scratch + "/b", one_pass=False)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    states = spark.read.parquet(scratch + "/a/history/after_run")
    for k in (0, 9, 26):
        mine = states.where(f"run = {k}").drop("run")
        theirs = read_history(spark, scratch + "/b/history", runs[k])
        assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0


def test_snapshot_sources_match_brute_force(spark, sf001):
    runs = fraud_history.FRAUD_HISTORY_RUNS[10:13]
    orders, customers, updates = fraud_history._inputs(spark, sf001)
    snaps = fraud_history.fraud_loss_snapshots(orders, customers, updates, runs).collect()
    brute = _brute_force_sources(sf001, runs)
    for k, at in enumerate(runs):
        mine = {r.id: (r.orderdate, r.country, r.netamount) for r in snaps if r.run == k}
        assert mine == brute[at]


def test_monthly_instants():
    assert fraud_history.monthly_instants("2024-11-01", "2025-02-01") == [
        "2024-11-01 00:00:00", "2024-12-01 00:00:00", "2025-01-01 00:00:00", "2025-02-01 00:00:00"]
    assert len(fraud_history.FRAUD_HISTORY_RUNS) == 27
