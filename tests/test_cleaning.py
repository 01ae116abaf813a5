import numpy as np
import pytest

from pyspark.sql import functions as F

from txnguard.operators import cleaning, quantiles


def test_median_fill_widens_integer_column(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    fills = cleaning.fit_fill_values(df, ["x"])
    out = fills.apply(df)
    assert dict(out.dtypes)["x"] == "double"
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),)], "x double")
    out = cleaning.fit_fill_values(df, ["x"]).apply(df)
    assert sorted(r.x for r in out.collect()) == [1.0, 1.5, 2.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    out = cleaning.fit_fill_values(df, ["x", "y"]).apply(df)
    assert [r.x for r in out.collect()] == [None, None]


def test_downcast_boundary(spark):
    df = spark.createDataFrame([(2**31 - 1, 2**31, -(2**31), 1)], "a long, b long, c long, d long")
    df = df.unionByName(spark.createDataFrame([(0, 0, 0, None)], "a long, b long, c long, d long"))
    info = {r["column_name"]: r["new_type"] for r in cleaning.integer_ranges(df)}
    assert info == {"a": "int", "b": "bigint", "c": "int", "d": "float"}


def test_float_narrowing_overflow_is_infinite(spark):
    df = spark.createDataFrame([(1e300,), (0.1,), (None,), (float("nan"),)], "x double")
    vals = [r.x for r in cleaning.downcast_floats(df).collect()]
    assert vals[0] == float("inf") and abs(vals[1] - 0.1) < 1e-8 and vals[2] is None and np.isnan(vals[3])


@pytest.mark.parametrize("accuracy", [10_000, 50, 20])
def test_exact_medians_match_numpy(spark, accuracy):
    rng = np.random.default_rng(3)
    # skewed values with many ties, a column with gaps and NaN, and an even count
    a = np.round(rng.exponential(10, 2001), 1)
    b = rng.integers(0, 5, 2001).astype(float)
    c = rng.normal(size=2001)
    c[::7] = np.nan
    rows = [(float(x), float(y), None if np.isnan(z) else float(z)) for x, y, z in zip(a, b, c)]
    rows.append((float("nan"), 2.0, float("nan")))
    df = spark.createDataFrame(rows, "a double, b double, c double").withColumns({
        "d": F.lit(None).cast("double"), "e": F.lit(7), "f": F.exp(F.col("a") * 30)})  # none, constant, over many magnitudes
    got = quantiles.exact_medians(df, ["a", "b", "c", "d", "e", "f"], accuracy=accuracy)
    assert got["a"] == np.median(a)
    assert got["b"] == np.median(np.append(b, 2.0))
    assert got["c"] == np.median(c[~np.isnan(c)])
    spread = [r.f for r in df.select("f").collect() if not np.isnan(r.f)]
    assert got["d"] is None and got["e"] == 7 and got["f"] == np.median(spread)


def test_half_way_median_fills_whole_numbers(spark):
    """A column without gaps in training keeps its half-way median for gaps in new rows."""
    from txnguard.plans.feature_jobs import ImputedMatrix

    matrix = ImputedMatrix.fit(spark.createDataFrame([(1, 0, 1), (2, 0, 2)], "txn_id long, is_fraud long, card1 long"))
    new = spark.createDataFrame([(3, None), (4, 9)], "txn_id long, card1 long")
    assert sorted(r.card1 for r in matrix.rows(new).collect()) == [1.5, 9.0]


def test_approx_median_rank_bound(spark):
    rng = np.random.default_rng(5)
    x = rng.lognormal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    m = quantiles.approx_medians(df, ["x"])["x"]
    n = len(x)
    assert (x < m).sum() <= n / 2 + 0.001 * n and (x > m).sum() <= n / 2 + 0.001 * n


def test_fill_categorical_keeps_values(spark):
    df = spark.createDataFrame([("WEB ",), ("",), (None,), ("missing",)], "s string")
    assert [r.s for r in cleaning.fill_categorical(df, ["s"]).collect()] == ["WEB ", "", "missing", "missing"]


def test_column_roles(spark):
    df = spark.createDataFrame([], "a long, b double, c string, d boolean, e timestamp_ntz, f int")
    roles = [r for _, _, r in cleaning.column_roles(df)]
    assert roles == ["numeric", "numeric", "categorical", "other", "other", "numeric"]
