"""Shared folders and staged tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_dir


def prepare(spark: SparkSession) -> None:
    """Make this package importable in the cluster's Python workers."""
    ship_package(spark)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows into a fresh folder of the shared checkpoint area and read them back.

    This cuts the lineage, and the rows survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``rows`` rows, else leave it.

    ``df`` must be narrow and cheap to count, such as a staged table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
