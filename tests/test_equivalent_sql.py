"""Each job against its equivalent SQL, run by DuckDB over the same input tables."""

import math
import os

import duckdb
import pytest

from txnguard.plans import cleaning_jobs as cj
from txnguard.plans import evaluation_jobs as ej
from txnguard.plans import feature_jobs as fj
from txnguard.plans import signal_jobs as sj

TABLES = ("payments", "identities", "new_payments", "new_identities", "detector_scores", "weight_settings")

CASES = [
    ("calendar_features", cj.calendar_features, cj.CALENDAR_FEATURES_SQL),
    ("cyclic_hour", cj.cyclic_hour, cj.CYCLIC_HOUR_SQL),
    ("impute_constant", cj.impute_constant, cj.IMPUTE_CONSTANT_SQL),
    ("join_match_audit", cj.join_match_audit, cj.JOIN_MATCH_AUDIT_SQL),
    ("left_join", cj.left_join, cj.LEFT_JOIN_SQL),
    ("level_frequencies", fj.level_frequencies, fj.LEVEL_FREQUENCIES_SQL),
    ("rare_label_fit", fj.rare_label_fit, fj.RARE_LABEL_FIT_SQL),
    ("zscore_lift", fj.zscore_lift, fj.ZSCORE_LIFT_SQL),
    ("ensemble_score", ej.ensemble_score, ej.ENSEMBLE_SCORE_SQL),
    ("reweight_ensemble", ej.reweight_ensemble, ej.REWEIGHT_ENSEMBLE_SQL),
    ("top_fraction", ej.top_fraction, ej.TOP_FRACTION_SQL),
    ("precision_at_k", ej.precision_at_k, ej.PRECISION_AT_K_SQL),
    ("precision_table", ej.precision_table, ej.PRECISION_TABLE_SQL),
    ("lift_at_k", ej.lift_at_k, ej.LIFT_AT_K_SQL),
    ("average_precision", ej.average_precision, ej.AVERAGE_PRECISION_SQL),
    ("card_velocity_features", sj.card_velocity_features, sj.CARD_VELOCITY_FEATURES_SQL),
    ("target_encode", sj.target_encode, sj.TARGET_ENCODE_SQL),
    ("scored_file_report", ej.scored_file_report, ej.SCORED_FILE_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tiny_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tiny_dir, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_equivalent_sql(spark, tiny_dir, duck, name, job, sql):
    df = job(spark, tiny_dir)
    got = _rows(df.collect())
    cur = duck.execute(sql)
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want
