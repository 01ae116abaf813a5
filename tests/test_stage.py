import os

from txnguard.plans import cleaning_jobs
from txnguard.sources import stage, weights


def test_publish_overwrite_and_partial(spark, scratch):
    loc = os.path.join(scratch, "stage")
    assert not stage.is_complete(spark, loc)
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    stage.publish(df, loc)
    stage.publish(df, loc)
    assert stage.read(spark, loc).count() == 2
    # a version folder written without being published is ignored
    df.write.parquet(os.path.join(loc, "v-99999999999999999999-partial"))
    assert stage.read(spark, loc).count() == 2


def test_build_or_reuse(spark, scratch):
    loc = os.path.join(scratch, "reuse")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n long")

    _, built1 = stage.build_or_reuse(spark, loc, build)
    rows, built2 = stage.build_or_reuse(spark, loc, build)
    assert (built1, built2) == (True, False) and rows.first().n == 1
    rows, built3 = stage.build_or_reuse(spark, loc, build, refresh=True)
    assert built3 and rows.first().n == 2


def test_weights_roundtrip_and_default(spark, scratch):
    weights.save_weights(spark, scratch, {"gmm": 0.1, "iso": 0.05, "ae": 0.85})
    assert weights.load_weights(spark, scratch) == {"iso": 0.05, "ae": 0.85, "gmm": 0.1}
    assert weights.load_weights(spark, os.path.join(scratch, "none")) == {"iso": 0.4, "ae": 0.3, "gmm": 0.3}


def test_stage_is_overwritten_without_a_second_join(spark, tiny_dir, scratch, monkeypatch):
    sources, publish = [], stage.publish
    monkeypatch.setattr(stage, "publish", lambda df, location: sources.append(df.inputFiles()) or publish(df, location))
    rows = cleaning_jobs.parquet_sink(spark, tiny_dir, f"{scratch}/sink")
    assert len(sources) == 2 and all("/sink/" in name for name in sources[1])
    assert rows.count() == cleaning_jobs.joined_payments(spark, tiny_dir).count()
