import numpy as np


from txnguard.operators.scaling import Moments, ScalerStats, fit_pca, minmax_of_standardised
from txnguard.session import compile_wide_rows


def test_standardise_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0)], "x double, c double")
    st = ScalerStats.fit(df, ["x", "c"])
    rows = df.select(*[e.alias(n) for e, n in zip(st.standardised(), ["x", "c"])]).collect()
    assert [round(r.x, 6) for r in rows] == [-1.341641, -0.447214, 0.447214, 1.341641]
    assert all(r.c == 0.0 for r in rows)
    mm = df.select(*[e.alias(n) for e, n in zip(minmax_of_standardised(st, st.standardised()), ["x", "c"])]).collect()
    assert [round(r.x, 12) for r in mm] == [0.0, round(1 / 3, 12), round(2 / 3, 12), 1.0]
    assert all(r.c == 0.0 for r in mm)


def test_minmax_not_clipped(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    st = ScalerStats.fit(df, ["x"])
    new = spark.createDataFrame([(5.0,), (0.0,)], "x double")
    assert [r[0] for r in new.select(st.minmax()[0]).collect()] == [2.0, -0.5]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([(row.tolist(),) for row in x], "v array<double>")
    model = fit_pca(df, "v", ["a", "b", "c", "d"], 3)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / (len(x) - 1))
    order = np.argsort(vals)[::-1][:3]
    assert np.allclose(model.variances, vals[order])
    for i, j in enumerate(order):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(model.components[i], v, atol=1e-8)
    proj = np.array([r[0] for r in model.transform(df, "v", "p").select("p").collect()])
    assert np.allclose(proj.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(proj.var(axis=0), vals[order] * (len(x) - 1) / len(x))


def test_one_pass_gives_scaler_and_components(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)) + [0.0, 1e7, -5.0]  # one column lies far from zero
    names = ["a", "b", "c", "same"]
    df = spark.createDataFrame([(*row.tolist(), 0.1) for row in x], ", ".join(f"{c} double" for c in names)).repartition(7)
    moments = Moments.fit(df, names)
    stats, expected = moments.scaler(names), ScalerStats.fit(df, names)
    assert (stats.count, stats.min, stats.max) == (400, expected.min, expected.max)
    assert np.allclose(stats.mean, expected.mean, rtol=1e-12) and np.allclose(stats.sd, expected.sd, rtol=1e-9)
    assert (stats.mean[3], stats.sd[3]) == (0.1, 0.0)
    model = moments.components(stats, 3)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    values, vectors = np.linalg.eigh(z.T @ z / 399)
    assert np.allclose(model.variances, values[::-1])
    assert np.allclose(np.abs(model.components[:, :3] @ vectors[:, ::-1]), np.eye(3), atol=1e-6)
    assert Moments.fit(df.limit(0), names).scaler(names).count == 0


def test_wide_rows_keep_a_limit_set_by_the_user(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    compile_wide_rows(session)
    assert session.conf.get(name) == "8000"
    session.conf.set(name, "5000")
    compile_wide_rows(session)
    assert session.conf.get(name) == "5000"
