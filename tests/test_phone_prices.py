import numpy as np
import pytest

from millrace.plans.phone_prices import predict_price_ranges
from millrace.plans.phones import CLEAN_MEASUREMENTS

SCHEMA = "row_no long, price_range int, " + ", ".join(f"{c} double" for c in CLEAN_MEASUREMENTS)


def plain_model(x, labels, ranges):
    """Weights, intercept last, that minimise the penalised loss, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag(np.tile([0.01] * (x.shape[1] - 1) + [0.0], len(ranges)))
    wanted = np.equal.outer(labels, ranges).astype(float)
    w = np.zeros((len(ranges), x.shape[1]))
    for _ in range(30):
        p = np.exp(x @ w.T)
        p /= p.sum(axis=1, keepdims=True)
        slope = ((p - wanted).T @ x / len(x)).ravel() + penalty @ w.ravel()
        curve = sum(np.kron(np.diag(q) - np.outer(q, q), np.outer(row, row)) for q, row in zip(p, x)) / len(x) + penalty
        w -= (np.linalg.pinv(curve) @ slope).reshape(w.shape)
    return w


def test_predictions_equal_a_plain_model(spark):
    random = np.random.default_rng(5)
    x = random.normal(5, 3, (60, len(CLEAN_MEASUREMENTS)))
    x[:, 3] = 7.0
    x[0, 3] = 8.0  # constant for the models that do not learn from the first row
    x[:, 4] = 2.0
    labels = np.where(x[:, 0] + random.normal(0, 2, 60) > 5, 3, np.where(x[:, 1] > 5, 1, 0))
    labels[10] = 9  # a range that only one phone has
    rows = [(i, int(labels[i]), *map(float, x[i])) for i in range(60)]
    got = {r.row_no: r for r in predict_price_ranges(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 60 and got[10].actual_probability == 0
    for fold in range(5):
        own = np.arange(60) % 5 == fold
        used = np.ptp(x[~own], axis=0) > 0
        scaled = (x[:, used] - x[~own][:, used].mean(axis=0)) / x[~own][:, used].std(axis=0)
        ranges = np.unique(labels[~own])
        w = plain_model(scaled[~own], labels[~own], ranges)
        for i in np.flatnonzero(own):
            p = np.exp(w @ np.append(scaled[i], 1.0))
            p /= p.sum()
            assert got[i].predicted_probability == pytest.approx(p.max(), abs=1e-3)
            assert got[i].actual_probability == pytest.approx(p[ranges == labels[i]].sum(), abs=1e-3)
            assert p[ranges == got[i].predicted_range][0] > p.max() - 1e-3


def test_one_range_or_nothing_to_learn_from(spark):
    row = lambda n, price: (n, price, *[float(n)] * len(CLEAN_MEASUREMENTS))
    predicted = lambda rows: [tuple(r)[2:] for r in predict_price_ranges(spark.createDataFrame(rows, SCHEMA)).orderBy("row_no").collect()]
    assert predicted([row(0, 2), row(5, 1)]) == [(None, None, None)] * 2
    assert predicted([row(0, 2), row(1, 1)]) == [(0.0, 1, 1.0), (0.0, 2, 1.0)]
    assert predicted([]) == []
