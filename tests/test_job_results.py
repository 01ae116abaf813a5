"""Whole jobs against results worked out with pandas from the same tables."""

import math

import numpy as np
import pandas as pd
import pytest
from txnguard.plans import cleaning_jobs, feature_jobs
from txnguard.plans.feature_jobs import ScaleReduce, holdout_flags
from txnguard.sources import stage


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_limit_takes_the_smallest_ids_of_each_input(spark, tiny_dir):
    fact, side = (table(tiny_dir, t).sort_values("txn_id").head(200)[["txn_id"]] for t in ("payments", "identities"))
    expected = fact.merge(side.assign(match=1), on="txn_id", how="left")
    got = cleaning_jobs.limit_rows(spark, tiny_dir, 200).select("txn_id", "id_01").toPandas()
    assert sorted(got["txn_id"]) == sorted(expected["txn_id"])


def test_duplicate_audit_counts(spark, tiny_dir):
    for row in cleaning_jobs.duplicate_audit(spark, tiny_dir).collect():
        rows = table(tiny_dir, row["table_name"])
        per_id = rows["txn_id"].value_counts()
        assert row.asDict() == {
            "table_name": row["table_name"], "row_count": len(rows), "distinct_ids": len(per_id),
            "repeated_ids": int((per_id > 1).sum()), "extra_rows": len(rows) - len(per_id),
            "exact_copies": int(rows.duplicated().sum())}


def test_holdout_has_the_exact_size_and_ignores_partitioning(spark):
    # one id holds a third of the rows
    ids = spark.range(3001).selectExpr("IF(id % 3 = 0, 7, id) AS txn_id")
    few, many = (sorted(map(tuple, holdout_flags(ids.repartition(p)).collect())) for p in (2, 7))
    assert few == many and len(few) == 3001 and sum(flag for _, flag in few) == 300
    assert few != sorted(map(tuple, holdout_flags(ids, seed=1).collect()))
    with pytest.raises(ValueError, match="at least 10"):
        holdout_flags(spark.range(9).toDF("txn_id"))


def test_unseen_levels(spark, tiny_dir):
    old, new = table(tiny_dir, "payments"), table(tiny_dir, "new_payments")
    expected = set()
    for column in ["product_cd", "card4", "card6", "p_emaildomain", "r_emaildomain", *(f"m{i}" for i in range(1, 7))]:
        shares = old[column].value_counts(normalize=True)
        kept = set(shares[shares > 0.01].index)
        for level, count in new[column].value_counts().items():
            if level not in kept:
                expected.add((column, level, count, level in shares.index))
        if new[column].isna().any():
            expected.add((column, None, int(new[column].isna().sum()), None))
    assert set(map(tuple, feature_jobs.unseen_level_report(spark, tiny_dir).collect())) == expected


def test_scaling_before_fitting_is_refused(spark):
    with pytest.raises(RuntimeError, match="before fit"):
        ScaleReduce().transform(spark.range(3))


def test_stage_narrows_the_key_and_rows_keep_it_wide(spark, tiny_dir, scratch):
    rows = cleaning_jobs.clean_stage(spark, tiny_dir, scratch)
    assert dict(rows.dtypes)["txn_id"] == "bigint"
    assert dict(stage.read(spark, f"{scratch}/processed").dtypes)["txn_id"] == "int"


def test_second_stage_run_reuses_the_joined_rows(spark, tiny_dir):
    rows = cleaning_jobs.stage_reuse(spark, tiny_dir)
    assert rows.count() == cleaning_jobs.joined_payments(spark, tiny_dir).count()


def test_new_stage_fills_gaps_with_its_own_medians(spark, tiny_dir):
    joined = table(tiny_dir, "new_payments").merge(table(tiny_dir, "new_identities"), on="txn_id", how="left")
    got = cleaning_jobs.clean_new_stage(spark, tiny_dir).toPandas()
    assert len(got) == len(joined) and not got.isna().any().any()
    for column in ("dist1", "id_02", "v294"):
        values = joined[column].astype("float32")
        expected = np.sort(values.fillna(np.float32(values.astype("float64").median())))
        assert np.array_equal(np.sort(got[column]), expected)
