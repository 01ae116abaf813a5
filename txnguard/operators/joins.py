"""Joining a fact table to a side table, and auditing how the join matches.

The fact-to-side join is a plain equi-join on one key: Spark picks a broadcast
hash join when the side table's statistics say it is small and a sort-merge join
otherwise; adaptive execution splits skewed partitions at run time.  NULL keys
never match (SQL semantics), so no all-pairs group can form on missing keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def left_join(fact: DataFrame, side: DataFrame, key: str, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Every fact row once per matching side row, or once with NULL side columns.

    Output columns: the fact columns in order, then the side columns except the key.
    Clashing names get ``suffixes`` on both sides.
    """
    clash = (set(fact.columns) & set(side.columns)) - {key}
    f = fact.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in fact.columns])
    s = side.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in side.columns])
    s_cols = [c for c in s.columns if c != key]
    joined = f.alias("f").join(s.alias("s"), F.col(f"f.{key}") == F.col(f"s.{key}"), "left")
    return joined.select(*[F.col(f"f.{c}") for c in f.columns], *[F.col(f"s.{c}") for c in s_cols])


def match_audit(fact: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """One row of counts describing how ``side`` matches ``fact`` on ``key``.

    Both tables are first reduced to (key, rows) by a partial aggregation, so the
    audit shuffles one row per distinct key, never the wide rows.
    """
    f = fact.groupBy(key).agg(F.count(F.lit(1)).alias("fn"))
    s = side.groupBy(key).agg(F.count(F.lit(1)).alias("sn"))
    both = f.join(s, key, "full_outer")
    return both.agg(
        F.coalesce(F.sum("fn"), F.lit(0)).cast("long").alias("payment_rows"),
        F.count("fn").cast("long").alias("payment_ids"),
        F.count(F.when(F.col("fn").isNotNull() & F.col("sn").isNotNull(), 1)).cast("long").alias("matched_ids"),
        F.coalesce(F.sum("sn"), F.lit(0)).cast("long").alias("identity_rows"),
        F.coalesce(F.sum(F.when(F.col("fn").isNull(), F.col("sn"))), F.lit(0)).cast("long").alias("orphan_identity_rows"),
        F.count(F.when(F.col("sn") >= 2, 1)).cast("long").alias("multi_identity_ids"),
        F.coalesce(F.sum(F.when(F.col("fn").isNotNull(), F.col("fn") * F.coalesce(F.col("sn"), F.lit(1)))), F.lit(0))
        .cast("long").alias("joined_rows"),
    )


def duplicate_audit(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Row count, distinct keys, repeated keys, extra rows and exact copies of one table.

    Exact copies compare every column with NULL equal to NULL and NaN equal to NaN,
    which is how ``GROUP BY`` treats them (Spark normalises NaN in grouping keys).
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    k = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.count(F.when(F.col("n") >= 2, 1)).cast("long").alias("repeated_ids"),
    ).collect()[0]
    distinct_rows = df.groupBy(*df.columns).count().count()
    row = (table_name, k["row_count"], k["distinct_ids"], k["repeated_ids"],
           k["row_count"] - k["distinct_ids"], k["row_count"] - distinct_rows)
    return df.sparkSession.createDataFrame(
        [row],
        "table_name string, row_count bigint, distinct_ids bigint, repeated_ids bigint, "
        "extra_rows bigint, exact_copies bigint",
    )
