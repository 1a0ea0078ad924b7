import datetime as dt
import random
from bisect import bisect_right

from millrace.operators.asof import with_latest_version


def test_latest_version_of_a_busy_key(spark):
    rng = random.Random(3)
    start = dt.datetime(2023, 12, 28)
    moments = lambda n: rng.sample([start + dt.timedelta(hours=h) for h in range(6000)], n)
    versions = {1: sorted(moments(5000)), 2: [start + dt.timedelta(days=100)], 3: sorted(moments(3))}
    points = [(key, at, i) for i, (key, at) in enumerate(
        [(1, at) for at in moments(3000)] + [(key, at) for key in (2, 3, 4) for at in moments(200)]
        + [(3, versions[3][0]), (None, start), (1, None)])]
    rows = [(key, at, f"{key}-{n}") for key, ats in versions.items() for n, at in enumerate(ats)]
    got = with_latest_version(spark.createDataFrame(points, "key long, at timestamp_ntz, point int"),
                              spark.createDataFrame(rows, "key long, since timestamp_ntz, version string"), "key", "at", "since")
    assert got.columns == ["key", "at", "point", "version"]
    want = {}
    for key, at, i in points:
        n = bisect_right(versions.get(key, []), at) if at else 0
        want[i] = f"{key}-{n - 1}" if n else None
    assert {r.point: r.version and r.version.version for r in got.collect()} == want
