"""Training and scoring flows on the smallest data folder, with small detector settings."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnguard.plans import detectors as det
from txnguard.plans import stages
from txnguard.plans.features import FeatureState, fit_features
from txnguard.sources.tables import read_table

SMALL = det.DetectorSettings(iso_trees=40, gmm_components=4, gmm_max_iter=10, ae_max_epochs=3)


@pytest.fixture(scope="module")
def trained(spark, tiny_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("model"))
    fact = read_table(spark, tiny_dir, "payments")
    side = read_table(spark, tiny_dir, "identities")
    cleaned, cstate = stages.build_processed_stage(spark, fact, side, os.path.join(root, "stage"))
    state = fit_features(cleaned, cstate)
    state.save(spark, os.path.join(root, "features"))
    res = det.train_models(spark, cleaned, state, root, SMALL)
    return root, cleaned, cstate, state, res


def test_processed_stage_has_no_gaps(trained):
    _, cleaned, _, _, _ = trained
    nulls = cleaned.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cleaned.columns]).first()
    # identity columns that are entirely missing may stay null; everything else is filled
    assert all(v == 0 for k, v in nulls.asDict().items() if not k.startswith("id_"))


def test_label_and_key_are_not_features(trained):
    _, _, _, state, _ = trained
    assert "txn_id" not in state.features and "is_fraud" not in state.features
    assert state.features[-1].endswith("_freq")


def test_label_does_not_change_features(spark, trained):
    _, cleaned, cstate, state, _ = trained
    flipped = cleaned.withColumn("is_fraud", 1 - F.col("is_fraud"))
    other = fit_features(flipped, cstate, pca_components=None)
    a = state.transform(cleaned).orderBy("txn_id").collect()
    b = other.transform(flipped).orderBy("txn_id").collect()
    assert [r.features for r in a] == [r.features for r in b]


def test_forest_contamination_on_training_rows(trained):
    _, _, _, _, res = trained
    share = res.training_scores.where(F.col("iso_score") > 0).count() / res.training_scores.count()
    assert abs(share - 0.03) < 0.015
    assert {m for m, _, _ in res.metrics} == {"iso", "ae", "gmm", "ensemble"}
