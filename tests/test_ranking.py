import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from txnguard.operators import ranking


def _scores(spark, n=3000, seed=0):
    rng = np.random.default_rng(seed)
    # a third of the rows share one score, to exercise heavy ties across partitions
    s = np.where(rng.random(n) < 0.33, 0.5, np.round(rng.random(n), 3))
    y = (rng.random(n) < 0.1 + 0.3 * s).astype(int)
    ids = rng.permutation(n) + 100
    pdf = pd.DataFrame({"id": ids, "s": s, "y": y})
    return pdf, spark.createDataFrame(pdf)


def _sorted(pdf):
    return pdf.sort_values(["s", "id"], ascending=[False, True]).reset_index(drop=True)


def test_global_rank_is_exact(spark):
    pdf, df = _scores(spark)
    out = ranking.ordered_positions(df, [F.col("s").desc(), F.col("id").asc()]).toPandas().sort_values("rank")
    assert list(out["rank"]) == list(range(1, len(pdf) + 1))
    ref = _sorted(pdf)
    assert (out["id"].to_numpy() == ref["id"].to_numpy()).all()


def test_rank_within_groups(spark):
    pdf, df = _scores(spark)
    both = df.select(F.lit("a").alias("g"), "*").unionByName(df.select(F.lit("b").alias("g"), "id", (-F.col("s")).alias("s"), "y"))
    out = ranking.ordered_positions(both, [F.col("s").desc(), F.col("id").asc()], ["g"]).toPandas()
    for g, part in out.groupby("g"):
        assert sorted(part["rank"]) == list(range(1, len(pdf) + 1))


def test_hits_at_fractions_brute_force(spark):
    pdf, df = _scores(spark)
    ref = _sorted(pdf)
    res = ranking.hits_at_fractions(df, "s", "id", "y", [0.01, 0.05, 0.1])
    for r in res:
        k = max(1, int(np.floor(len(pdf) * r["fraction"])))
        assert r["k"] == k and r["hits"] == int(ref["y"][:k].sum())


def test_smallest_k_and_ties_take_lowest_ids(spark):
    df = spark.createDataFrame([(i, 1.0, i % 2) for i in range(10, 0, -1)], "id long, s double, y long")
    ranked, n_of = ranking.top_fraction_rows(df, "s", "id", [0.01])
    rows = ranked.collect()
    assert n_of[()] == 10 and len(rows) == 1 and rows[0]["id"] == 1


def test_average_precision_cases(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y long")
    assert abs(ranking.average_precision(df, "s", "y").first()[0] - 0.833333) < 1e-6
    tied = spark.createDataFrame([(1.0, y) for y in [0, 1, 0, 0, 1]], "s double, y long")
    assert abs(ranking.average_precision(tied, "s", "y").first()[0] - 0.4) < 1e-12
    none = spark.createDataFrame([(float(i), 0) for i in range(5)], "s double, y long")
    assert ranking.average_precision(none, "s", "y").first()[0] == 0.0


def test_average_precision_brute_force(spark):
    pdf, df = _scores(spark, seed=4)
    g = pdf.groupby("s").agg(n=("y", "size"), tp=("y", "sum")).sort_index(ascending=False)
    ref = float((g["tp"] * g["tp"].cumsum() / g["n"].cumsum()).sum() / g["tp"].sum())
    got = ranking.average_precision(df, "s", "y").first()[0]
    assert abs(got - ref) < 1e-12


def test_precision_curve_brute_force(spark):
    pdf, df = _scores(spark, n=1234, seed=7)
    ref = _sorted(pdf)
    cur = ranking.precision_curve(df, "s", "id", "y").toPandas().set_index("permille")
    n = len(pdf)
    assert len(cur) == 1000
    for m in (1, 2, 3, 17, 500, 999, 1000):
        k = max(1, (n * m) // 1000)
        assert cur.loc[m, "k"] == k
        assert abs(cur.loc[m, "precision"] - ref["y"][:k].sum() / k) < 1e-12
    assert abs(cur.loc[1000, "precision"] - pdf["y"].mean()) < 1e-12


def test_results_do_not_depend_on_partitioning(spark):
    pdf, df = _scores(spark, seed=11)
    a = ranking.hits_at_fractions(df.repartition(1), "s", "id", "y", [0.01, 0.1])
    b = ranking.hits_at_fractions(df.repartition(7), "s", "id", "y", [0.01, 0.1])
    assert [(r["k"], r["hits"]) for r in a] == [(r["k"], r["hits"]) for r in b]
    ap1 = ranking.average_precision(df.repartition(1), "s", "y").first()[0]
    ap7 = ranking.average_precision(df.repartition(7), "s", "y").first()[0]
    assert abs(ap1 - ap7) < 1e-12


def test_ranking_plan_never_gathers_rows_in_one_partition(spark):
    _, df = _scores(spark, seed=12)
    ranked = ranking.ordered_positions(df, [F.col("s").desc(), F.col("id").asc()], sums=["y"])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
