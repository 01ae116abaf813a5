"""Spending speed over time blocks, rates for new rows, and distances between distributions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnguard.operators.distributions import ks_distances, ks_probability
from txnguard.operators.target_rates import TargetRates
from txnguard.operators.velocity import payment_velocity
from txnguard.plans import feature_jobs, signal_jobs


def test_velocity_of_a_busy_card_equals_plain_loops(spark):
    draw = np.random.default_rng(1)
    rows = [(i, int(draw.integers(0, 3)), int(draw.integers(-50, 300)), float(round(draw.exponential(20), 3))) for i in range(300)]
    rows[7] = (*rows[7][:3], float("nan"))
    got = payment_velocity(spark.createDataFrame(rows + rows[:20], "id long, card long, t long, x double"),
                           "id", "card", "t", "x", {"a": 5, "b": 90}, block_seconds=20)
    expected = {}
    for i, card, t, _ in rows:
        before = [(u, x) for _, c, u, x in rows if c == card and u < t]
        sums = [f([(u, x) for u, x in before if u >= t - w]) for w in (5, 90) for f in (
            len, lambda own: round(sum(x for _, x in own if not math.isnan(x)), 6))]
        expected[i] = (*sums, t - max(u for u, _ in before) if before else None)
    found = {r[0]: (r[1], round(r[2], 6), r[3], round(r[4], 6), r[5]) for r in got.collect()}
    assert got.count() == len(rows) and found == expected


def test_new_rows_get_rates_over_all_folds(spark, scratch):
    rows = [(i, "a" if i % 3 else None, i % 2, float("nan") if i % 5 else 1.0) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, c string, y long, d double")
    rates = TargetRates.fit(df, ["c", "d"], F.col("id") % 5, "y", f"{scratch}/rates")
    new = spark.createDataFrame([("a", None), (None, 1.0), ("never seen", 2.0)], "c string, d double")
    found = {r.c: (r.c_rate, r.d_rate) for r in TargetRates.load(spark, f"{scratch}/rates", ["c", "d"]).encode_new(new).collect()}
    assert found["a"] == pytest.approx(((20 + 10) / 60, (24 + 10) / 68))
    assert found[None] == pytest.approx(((10 + 10) / 40, (6 + 10) / 32)) and found["never seen"] == (0.5, 0.5)
    one_fold = rates.encode_training(df.where("id = 0"), F.lit(0)).first()
    assert one_fold.c_rate == pytest.approx((8 + 10) / 36)


def _distance(a, b):
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_distances_equal_numpy(spark):
    draw = np.random.default_rng(2)
    old = {"x": np.round(draw.normal(size=500), 1), "y": np.array([1.0, 2, 3, 4])}
    new = {("x", 1): np.round(draw.normal(0.4, size=300), 1), ("y", 1): np.array([3.0, 4, 5, 6]), ("y", 2): old["y"]}
    found = ks_distances(
        spark.createDataFrame([(f, float(v)) for f, own in old.items() for v in own], "feature string, value double"),
        spark.createDataFrame([(f, m, float(v)) for (f, m), own in new.items() for v in own], "feature string, month int, value double"),
        "month").withColumn("p", ks_probability(F.col("ks"), F.col("n_reference"), F.col("n_group"))).collect()
    assert {(r.feature, r.month): round(r.ks, 12) for r in found} == {k: round(_distance(old[k[0]], v), 12) for k, v in new.items()}
    for r in found:
        scaled = r.ks * math.sqrt(r.n_reference * r.n_group / (r.n_reference + r.n_group))
        series = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * scaled**2) for j in range(1, 500)) if r.ks else 1.0
        assert r.p == pytest.approx(series, abs=1e-12)


def test_drift_of_model_inputs(spark, tiny_dir):
    found = {(str(r.month), r.feature): r for r in signal_jobs.ks_drift_monitor(spark, tiny_dir).collect()}
    payments, identities, new, new_identities = (
        spark.read.parquet(f"{tiny_dir}/{t}.parquet").toPandas() for t in ("payments", "identities", "new_payments", "new_identities"))
    payments, new = payments.merge(identities, on="txn_id", how="left"), new.merge(new_identities, on="txn_id", how="left")
    months = (np.datetime64("2017-11-30") + new["txn_dt"].to_numpy().astype("timedelta64[s]")).astype("datetime64[M]")
    assert len({m for m, _ in found}) == len(set(months))
    for month in set(months):
        own = found[f"{month}-01", "amount"]
        want = _distance(payments["amount"].astype("float32"), new["amount"][months == month].astype("float32"))
        assert own.ks == pytest.approx(want, abs=1e-12) and own.n_new == (months == month).sum() and own.n_train == len(payments)
        assert found[f"{month}-01", "txn_dt"].ks == 1.0 and found[f"{month}-01", "txn_dt"].p_value < 1e-9
    assert {f for _, f in found} == set(feature_jobs.prepare_training(spark, tiny_dir, pca_components=None).state.features)
