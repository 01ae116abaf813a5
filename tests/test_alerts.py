"""Alert reports against the same numbers worked out in pandas."""

import numpy as np
import pandas as pd
import pytest

from txnguard.plans import alert_jobs


@pytest.fixture(scope="module")
def scored(tiny_dir):
    scores = pd.read_parquet(f"{tiny_dir}/detector_scores.parquet")
    scores["blend"] = (0.4 * scores.iso_score + 0.3 * scores.ae_score) + 0.3 * scores.gmm_score
    payments = pd.read_parquet(f"{tiny_dir}/payments.parquet").drop_duplicates("txn_id").drop(columns="is_fraud")
    devices = pd.read_parquet(f"{tiny_dir}/identities.parquet").drop_duplicates("txn_id")[["txn_id", "device_type"]]
    rows = scores.merge(payments, on="txn_id", how="left").merge(devices, on="txn_id", how="left")
    rows["day"] = (pd.Timestamp("2017-11-30") + pd.to_timedelta(rows.txn_dt, unit="s")).dt.date
    return rows.sort_values(["blend", "txn_id"], ascending=[False, True], ignore_index=True)


def test_deciles_of_scores(spark, tiny_dir, scored):
    got = {(r.score_name, r.decile): r for r in alert_jobs.score_calibration(spark, tiny_dir).collect()}
    expected = {}
    for name in alert_jobs.DETECTORS:
        lower = np.searchsorted(np.sort(scored[name].to_numpy()), scored[name].to_numpy(), side="left")
        for decile, part in scored.groupby(10 * lower // len(scored) + 1):
            expected[name, decile] = (part[name].min(), part[name].max(), len(part), part.is_fraud.sum())
    assert {k: (r.min_score, r.max_score, r.row_count, r.frauds) for k, r in got.items()} == expected


def test_daily_alert_budgets(spark, tiny_dir, scored):
    got = {(r.day, r.budget): (r.alerts, r.hits, r.frauds)
           for r in alert_jobs.alert_budget_report(spark, tiny_dir).collect()}
    for budget in alert_jobs.DAILY_BUDGETS:
        total = np.zeros(3, dtype=int)
        for day, rows in scored.groupby("day"):
            expected = (min(budget, len(rows)), rows.is_fraud.head(budget).sum(), rows.is_fraud.sum())
            assert got.pop((day, budget)) == expected
            total += expected
        assert got.pop((None, budget)) == tuple(total)
    assert not got


def test_segments_of_alerts(spark, tiny_dir, scored):
    alerted = scored.index < max(1, int(len(scored) * 0.01))
    got = {(r.segment, r.level): (r.row_count, r.frauds, r.alerts, r.hits)
           for r in alert_jobs.alert_segment_report(spark, tiny_dir).collect()}
    for segment in alert_jobs.PAYMENT_SEGMENTS + alert_jobs.IDENTITY_SEGMENTS:
        for level, rows in scored.assign(alerted=alerted).groupby(segment, dropna=False):
            key = (segment, None if pd.isna(level) else level)
            flagged = rows[rows.alerted]
            assert got.pop(key) == (len(rows), rows.is_fraud.sum(), len(flagged), flagged.is_fraud.sum())
    assert not got


def test_reasons_are_the_largest_deviations(spark, tiny_dir, scored):
    got = alert_jobs.alert_reasons(spark, tiny_dir).toPandas()
    alerts = set(scored.txn_id.head(max(1, int(len(scored) * 0.01))))
    assert set(got.txn_id) == alerts and (got.groupby("txn_id").size() == 3).all()
    for _, rows in got.sort_values("reason").groupby("txn_id"):
        assert rows.z.abs().round(6).is_monotonic_decreasing


def test_weights_tested_on_later_months(spark, tiny_dir, scored):
    got = alert_jobs.weight_backtest(spark, tiny_dir).toPandas().sort_values("month")
    month = pd.to_datetime(scored.day).dt.to_period("M")
    later = sorted(month.dropna().unique())[1:]
    assert [str(m)[:7] for m in got.month] == [str(m) for m in later]
    for row, m in zip(got.itertuples(), later):
        part = scored[month == m]
        assert (row.n, row.k) == (len(part), max(1, int(len(part) * 0.01)))
        assert row.default_precision == part.is_fraud.head(row.k).mean()
        searched = (row.w_iso * part.iso_score + row.w_ae * part.ae_score) + row.w_gmm * part.gmm_score
        best = part.assign(s=searched).sort_values(["s", "txn_id"], ascending=[False, True])
        assert row.precision == best.is_fraud.head(row.k).mean()
