import numpy as np

from txnguard.plans.feature_jobs import drift_rows


def test_drift_matches_numpy(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=(4000, 2))
    b = np.column_stack([rng.normal(size=3000), rng.normal(0.5, 2.0, size=3000)])
    train = spark.createDataFrame([(r.tolist(),) for r in a], "features array<double>")
    new = spark.createDataFrame([(r.tolist(),) for r in b], "features array<double>")
    out = {r.feature: r for r in drift_rows(train, new, ["same", "moved"]).collect()}
    for j, name in enumerate(["same", "moved"]):
        edges = np.quantile(a[:, j], np.arange(1, 10) / 10)
        p = np.bincount(np.searchsorted(edges, a[:, j], side="left"), minlength=10) / len(a)
        q = np.bincount(np.searchsorted(edges, b[:, j], side="left"), minlength=10) / len(b)
        p, q = np.maximum(p, 1e-4), np.maximum(q, 1e-4)
        assert abs(out[name].psi - float(np.sum((q - p) * np.log(q / p)))) < 0.01
        assert abs(out[name].new_mean - b[:, j].mean()) < 1e-9 and abs(out[name].train_sd - a[:, j].std()) < 1e-9
    assert out["same"].psi < 0.02 < 0.2 < out["moved"].psi
