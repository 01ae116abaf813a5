from txnguard.operators.encoders import RARE_TOKEN, FrequencyEncoder, RareLevelGrouper, level_frequencies


def test_rare_boundary_is_rare(spark):
    df = spark.createDataFrame([("a",)] * 99 + [("b",)], "c string")
    g = RareLevelGrouper.fit(df, ["c"], 0.01)
    assert g.kept == {"c": ["a"]}
    out = [r.c for r in g.transform(spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")).collect()]
    assert out == ["a", RARE_TOKEN, RARE_TOKEN, RARE_TOKEN]


def test_unseen_level_gets_rare_frequency(spark):
    df = spark.createDataFrame([("a",)] * 99 + [("b",)], "c string")
    g = RareLevelGrouper.fit(df, ["c"], 0.01)
    enc = FrequencyEncoder.fit(g.transform(df), ["c"])
    new = g.transform(spark.createDataFrame([("z",)], "c string"))
    assert abs(enc.transform(new).first()["c_freq"] - 0.01) < 1e-8


def test_frequencies_ignore_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    enc = FrequencyEncoder.fit(df, ["c"])
    vals = [r.c_freq for r in enc.transform(df).collect()]
    assert [round(v, 6) for v in vals] == [round(2 / 3, 6), round(2 / 3, 6), round(1 / 3, 6), 0.0]


def test_levels_compare_exactly(spark):
    df = spark.createDataFrame([("WEB",), ("WEB ",), ("web",), ("WEB",), (None,)], "c string")
    rows = {r.level: (r.row_count, r.frequency) for r in level_frequencies(df, ["c"]).collect()}
    assert rows == {"WEB": (2, 0.5), "WEB ": (1, 0.25), "web": (1, 0.25)}


def test_one_pass_fit_equals_two_pass_fit(spark):
    from txnguard.operators.encoders import fit_grouping_and_frequencies

    rows = [("a",)] * 50 + [("b",)] * 30 + [("c",)] * 1 + [(None,)] * 19 + [("d",)] * 1
    df = spark.createDataFrame(rows, "c string")
    g1 = RareLevelGrouper.fit(df, ["c"], 0.01)
    e1 = FrequencyEncoder.fit(g1.transform(df), ["c"])
    g2, e2 = fit_grouping_and_frequencies(df, ["c"], 0.01)
    assert g1.kept == g2.kept
    assert e1.freqs.keys() == e2.freqs.keys()
    for k, v in e1.freqs["c"].items():
        assert abs(e2.freqs["c"][k] - v) < 1e-15
