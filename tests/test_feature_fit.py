"""The fitted feature chain against a pandas computation from the same processed rows."""

import os

import numpy as np
import pandas as pd

from txnguard.plans import stages
from txnguard.plans.features import fit_features
from txnguard.sources.tables import read_table


def _pandas_features(cleaned: pd.DataFrame, numeric_order: list[str], cats: list[str]) -> tuple[list[str], np.ndarray]:
    df = cleaned.copy()
    ts = pd.Timestamp("2017-11-30") + pd.to_timedelta(df["txn_dt"].astype("int64"), unit="s")
    df["dow"] = ts.dt.dayofweek
    df["hour"] = ts.dt.hour
    df["month"] = ts.dt.month
    df["hour_sin"] = np.sin(2 * np.pi * df["hour"] / 24)
    df["hour_cos"] = np.cos(2 * np.pi * df["hour"] / 24)
    for c in cats:
        share = df[c].value_counts(normalize=True)
        keep = set(share[share > 0.01].index)
        df[c] = df[c].where(df[c].isin(keep), "__rare__")
        freq = df[c].value_counts(normalize=True)
        df[f"{c}_freq"] = df[c].map(freq).astype("float32")
    names = numeric_order + [f"{c}_freq" for c in cats]
    x = df[names].astype("float64").to_numpy()
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - mean) / sd
    lo, hi = z.min(axis=0), z.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    y = np.where(hi > lo, (z - lo) / span, 0.0)
    return names, y


def test_feature_fit_matches_pandas(spark, tiny_dir, tmp_path):
    fact = read_table(spark, tiny_dir, "payments")
    side = read_table(spark, tiny_dir, "identities")
    cleaned, cstate = stages.build_processed_stage(spark, fact, side, str(tmp_path / "stage"))
    state = fit_features(cleaned, cstate, pca_components=None)
    got = state.transform(cleaned, keep=["txn_id"]).toPandas()
    pdf = cleaned.toPandas()
    numeric = [c for c in pdf.columns if pd.api.types.is_numeric_dtype(pdf[c])
               and c not in ("txn_id", "is_fraud") and pdf[c].notna().any()]
    numeric += ["dow", "hour", "month", "hour_sin", "hour_cos"]
    cats = [c for c in pdf.columns if pdf[c].dtype == object]
    assert cats == state.categorical
    names, want = _pandas_features(pdf, numeric, cats)
    assert names == state.features
    order_got = np.argsort(got["txn_id"].to_numpy(), kind="stable")
    order_want = np.argsort(pdf["txn_id"].to_numpy(), kind="stable")
    g = np.vstack(got["features"].to_numpy())[order_got]
    w = want[order_want]
    # copies of one transaction are identical rows, so sorting by id aligns the two tables
    assert g.shape == w.shape
    assert np.allclose(g, w, rtol=0, atol=1e-9)


def test_reloaded_state_gives_the_same_features(spark, tiny_dir):
    """Every feature of every new row is equal after saving the state and loading it in a new session."""
    from txnguard.plans import feature_jobs

    training = feature_jobs.prepare_training(spark, tiny_dir)
    new = feature_jobs.new_joined(spark, tiny_dir)
    in_memory = training.state.transform(new, keep=["txn_id", "received_at"])
    fresh = spark.newSession()
    loaded = feature_jobs.FeatureState.load(fresh, f"{training.root}/features")
    reloaded = loaded.transform(feature_jobs.new_joined(fresh, tiny_dir), keep=["txn_id", "received_at"])

    def rows(df):
        return sorted(tuple(r) for r in df.select("txn_id", "received_at", "features").collect())

    assert rows(in_memory) == rows(reloaded)
    assert np.allclose(training.state.projected(training.cleaned, keep=["txn_id"]).orderBy("txn_id").first().pca,
                       loaded.projected(training.cleaned, keep=["txn_id"]).orderBy("txn_id").first().pca, rtol=0, atol=1e-12)
