"""Jobs over the raw inputs: column roles, narrowing, gap filling, joins and audits.

Every job takes ``(spark, data_dir)`` (the folder holding the input tables) and
returns a lazy DataFrame; jobs that must publish a stage write it under a fresh
folder of the shared work area (see ``txnguard.session.work_dir``) unless a
location is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import time as tf
from ..operators import cleaning, joins
from ..session import work_dir
from ..sources import stage
from ..sources.csv_files import read_csv_files
from ..sources.tables import IDENTITIES, KEY, NEW_IDENTITIES, NEW_PAYMENTS, PAYMENTS, TIME, read_table
from . import stages

log = logging.getLogger(__name__)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column of the three raw tables: numeric, categorical or other."""
    rows = []
    for name in (PAYMENTS, IDENTITIES, NEW_PAYMENTS):
        df = read_table(spark, data_dir, name)
        rows += [(name, c, pos, role) for c, pos, role in cleaning.column_roles(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, role string")


def downcast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """payments with every double narrowed to float."""
    return cleaning.downcast_floats(read_table(spark, data_dir, PAYMENTS))


def joined_payments(spark: SparkSession, data_dir: str, new: bool = False) -> DataFrame:
    fact = read_table(spark, data_dir, NEW_PAYMENTS if new else PAYMENTS)
    side = read_table(spark, data_dir, NEW_IDENTITIES if new else IDENTITIES)
    return stages.joined_rows(fact, side, KEY)


def downcast_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bigint column of the joined table: range, null count and its narrowed type."""
    info = cleaning.integer_ranges(joined_payments(spark, data_dir))
    return spark.createDataFrame(
        [(r["column_name"], r["min_value"], r["max_value"], r["null_count"], r["new_type"]) for r in info],
        "column_name string, min_value bigint, max_value bigint, null_count bigint, new_type string",
    )


def _impute(spark: SparkSession, data_dir: str, method: str, state_dir: str | None) -> DataFrame:
    df = read_table(spark, data_dir, PAYMENTS)
    cols = cleaning.numeric_columns(df)
    fills = cleaning.fit_fill_values(df, cols, method=method)
    target = state_dir or work_dir(spark, f"medians-{method}")
    spark.createDataFrame(
        [(c, fills.types[c], fills.values[c]) for c in cols], "column_name string, type string, value double"
    ).coalesce(1).write.parquet(target)
    return fills.apply(df)


def impute_median(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """payments with numeric gaps (NULL or NaN) filled by exact column medians; medians stored."""
    return _impute(spark, data_dir, "exact", state_dir)


def impute_median_approx(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """As impute_median with sketch medians (rank error about 1e-4 of the count)."""
    return _impute(spark, data_dir, "approx", state_dir)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id and the string columns of payments with NULL replaced by 'missing'."""
    df = read_table(spark, data_dir, PAYMENTS)
    cats = cleaning.categorical_columns(df)
    return cleaning.fill_categorical(df.select(KEY, *cats), cats)


def offset_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, PAYMENTS)
    return df.select(KEY, TIME, tf.offset_timestamp(F.col(TIME)).alias("txn_ts"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, PAYMENTS)
    ts = tf.offset_timestamp(F.col(TIME))
    return df.select(KEY, tf.day_of_week(ts).alias("dow"), tf.hour_of_day(ts).alias("hour"),
                     tf.month_of_year(ts).alias("month"))


def cyclic_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, PAYMENTS)
    hour = tf.hour_of_day(tf.offset_timestamp(F.col(TIME)))
    return df.select(KEY, hour.alias("hour"), tf.hour_sin(hour).alias("hour_sin"), tf.hour_cos(hour).alias("hour_cos"))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Developer subset: the n smallest ids of each input, then the left join.

    ``orderBy(key).limit(n)`` plans as a bounded top-n (TakeOrderedAndProject): each
    task keeps at most n rows, whatever the table size.
    """
    fact = _first_ids(read_table(spark, data_dir, PAYMENTS), n)
    side = _first_ids(read_table(spark, data_dir, IDENTITIES), n)
    return stages.joined_rows(fact, side, KEY)


def _first_ids(rows: DataFrame, n: int | None) -> DataFrame:
    return rows if n is None else rows.orderBy(KEY).limit(n)


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """new_payments left-joined to new_identities on txn_id."""
    return joined_payments(spark, data_dir, new=True)


def join_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.match_audit(read_table(spark, data_dir, PAYMENTS), read_table(spark, data_dir, IDENTITIES), KEY)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [joins.duplicate_audit(read_table(spark, data_dir, t), KEY, t)
             for t in (PAYMENTS, IDENTITIES, NEW_PAYMENTS, NEW_IDENTITIES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_identities_stage(spark: SparkSession, data_dir: str, location: str | None = None,
                          refresh: bool = False) -> DataFrame:
    """Publish the joined training stage (reused when complete) and return its rows."""
    fact = read_table(spark, data_dir, PAYMENTS)
    side = read_table(spark, data_dir, IDENTITIES)
    rows, _ = stages.build_joined_stage(fact, side, location or work_dir(spark, "joined"), KEY, refresh)
    return rows


def stage_reuse(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Run the processed-stage job twice on one location; returns the joined stage that the second run reused."""
    root = location or work_dir(spark, "stage-reuse")
    clean_stage(spark, data_dir, root)
    first = stage.current_version(spark, f"{root}/joined")
    clean_stage(spark, data_dir, root)
    if stage.current_version(spark, f"{root}/joined") != first:
        raise RuntimeError("a complete stage was rebuilt")
    return stage.read(spark, f"{root}/joined")


def clean_stage(spark: SparkSession, data_dir: str, stage_root: str | None = None,
                refresh: bool = False) -> DataFrame:
    """The processed training stage: joined, narrowed, gap-filled; medians stored."""
    root = stage_root or work_dir(spark, "train-stage")
    fact = read_table(spark, data_dir, PAYMENTS)
    side = read_table(spark, data_dir, IDENTITIES)
    rows, state = stages.build_processed_stage(spark, fact, side, root, KEY, refresh)
    _store_fills(spark, state, f"{root}/medians")
    return rows


def stage_from_csv(spark: SparkSession, payments: str, identities: str, payment_schema: StructType,
                   identity_schema: StructType, stage_root: str | None = None,
                   limit: int | None = None) -> DataFrame:
    """The processed training stage from CSV files; ``limit`` takes the smallest ids of each, for trials."""
    root = stage_root or work_dir(spark, "train-stage")
    fact = _first_ids(read_csv_files(spark, payments, payment_schema), limit)
    side = _first_ids(read_csv_files(spark, identities, identity_schema), limit)
    rows, state = stages.build_processed_stage(spark, fact, side, root, KEY, refresh=True)
    _store_fills(spark, state, f"{root}/medians")
    return rows


def clean_new_stage(spark: SparkSession, data_dir: str, stage_root: str | None = None,
                    refresh: bool = False) -> DataFrame:
    """The processed stage of the later unlabelled split, with its own medians."""
    root = stage_root or work_dir(spark, "new-stage")
    fact = read_table(spark, data_dir, NEW_PAYMENTS)
    side = read_table(spark, data_dir, NEW_IDENTITIES)
    rows, state = stages.build_processed_stage(spark, fact, side, root, KEY, refresh)
    _store_fills(spark, state, f"{root}/medians")
    return rows


def _store_fills(spark: SparkSession, state: stages.CleanState, location: str) -> None:
    rows = [(c, state.fills.types.get(c), v) for c, v in state.fills.values.items()]
    stage.publish(spark.createDataFrame(rows, "column_name string, type string, value double").coalesce(1), location)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """payments exactly as stored."""
    return read_table(spark, data_dir, PAYMENTS)


def parquet_sink(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the joined rows as a stage twice (overwrite) and read the published copy back."""
    loc = location or work_dir(spark, "parquet-sink")
    stage.publish(joined_payments(spark, data_dir), loc)
    # earlier versions stay in place, so the stage can be overwritten with its own rows without a second join
    stage.publish(stage.read(spark, loc), loc)
    return stage.read(spark, loc)


# --------------------------------------------------------------------------- equivalent SQL
# DuckDB statements of the same results over the input tables registered as views;
# the tests compare the jobs with them.

CALENDAR_FEATURES_SQL = """
SELECT txn_id,
       CAST(isodow(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(txn_dt)) - 1 AS TINYINT) AS dow,
       CAST(hour(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(txn_dt)) AS TINYINT) AS hour,
       CAST(month(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(txn_dt)) AS TINYINT) AS month
FROM payments
"""

CYCLIC_HOUR_SQL = """
SELECT txn_id, CAST(h AS TINYINT) AS hour, sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos
FROM (SELECT txn_id, hour(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(txn_dt)) AS h FROM payments)
"""

IMPUTE_CONSTANT_SQL = """
SELECT txn_id, COALESCE(product_cd, 'missing') AS product_cd, COALESCE(card4, 'missing') AS card4,
       COALESCE(card6, 'missing') AS card6, COALESCE(p_emaildomain, 'missing') AS p_emaildomain,
       COALESCE(r_emaildomain, 'missing') AS r_emaildomain, COALESCE(m1, 'missing') AS m1,
       COALESCE(m2, 'missing') AS m2, COALESCE(m3, 'missing') AS m3, COALESCE(m4, 'missing') AS m4,
       COALESCE(m5, 'missing') AS m5, COALESCE(m6, 'missing') AS m6
FROM payments
"""

JOIN_MATCH_AUDIT_SQL = """
WITH f AS (SELECT txn_id, COUNT(*) AS fn FROM payments GROUP BY txn_id),
     s AS (SELECT txn_id, COUNT(*) AS sn FROM identities GROUP BY txn_id),
     b AS (SELECT f.fn, s.sn FROM f FULL OUTER JOIN s ON f.txn_id = s.txn_id)
SELECT CAST(COALESCE(SUM(fn), 0) AS BIGINT) AS payment_rows,
       CAST(COUNT(fn) AS BIGINT) AS payment_ids,
       CAST(COUNT(CASE WHEN fn IS NOT NULL AND sn IS NOT NULL THEN 1 END) AS BIGINT) AS matched_ids,
       CAST(COALESCE(SUM(sn), 0) AS BIGINT) AS identity_rows,
       CAST(COALESCE(SUM(CASE WHEN fn IS NULL THEN sn END), 0) AS BIGINT) AS orphan_identity_rows,
       CAST(COUNT(CASE WHEN sn >= 2 THEN 1 END) AS BIGINT) AS multi_identity_ids,
       CAST(COALESCE(SUM(CASE WHEN fn IS NOT NULL THEN fn * COALESCE(sn, 1) END), 0) AS BIGINT) AS joined_rows
FROM b
"""

LEFT_JOIN_SQL = """
SELECT p.*, i.* EXCLUDE (txn_id)
FROM new_payments p LEFT JOIN new_identities i ON p.txn_id = i.txn_id
"""
