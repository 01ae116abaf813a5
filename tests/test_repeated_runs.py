"""Jobs that run again on the same location, and scored files that keep every value."""

import datetime

import numpy as np
import pytest

from txnguard.plans import cleaning_jobs
from txnguard.plans.detectors import DetectorSettings
from txnguard.session import spread
from txnguard.sources import weights


def test_second_save_of_weights_is_read(spark, scratch):
    weights.save_weights(spark, scratch, {"iso": 1.0, "ae": 0.0, "gmm": 0.0})
    weights.save_weights(spark, scratch, {"iso": 0.2, "ae": 0.3, "gmm": 0.5})
    assert weights.load_weights(spark, scratch) == {"iso": 0.2, "ae": 0.3, "gmm": 0.5}


def test_clean_stage_runs_twice_on_one_location(spark, tiny_dir, scratch):
    first = cleaning_jobs.clean_stage(spark, tiny_dir, scratch).count()
    assert cleaning_jobs.clean_stage(spark, tiny_dir, scratch, refresh=True).count() == first


def test_spreading_runs_no_job(spark, tiny_dir):
    tracker, group = spark.sparkContext.statusTracker(), "spread-test"
    rows = spark.read.parquet(f"{tiny_dir}/payments.parquet").groupBy("card1").count()
    spark.sparkContext.setJobGroup(group, group)
    try:
        spread(rows, 8)
        assert not tracker.getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


SMALL = DetectorSettings(iso_trees=20, iso_samples=64, gmm_components=3, gmm_max_iter=5, ae_max_epochs=2,
                         ae_hidden=(16,), ae_latent=4, ae_shards=2, grid_steps=4)
