"""Encoding levels by their share of positive labels, without letting a row see its own label.

A training row's rate comes from the rows of the other folds, drawn towards their overall
share.  New rows get the rates over all folds.  Only counts per level and fold are kept: one
aggregation over (column, level, fold) serves all columns, with partial sums on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLDS = 5
PRIOR_ROWS = 20


def _level(df: DataFrame, c: str) -> Column:
    """A column's value as text that tells NULL from every level; NaN counts as NULL."""
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        x = F.nanvl(x, F.lit(None).cast("double"))
    return F.coalesce(F.concat(F.lit("="), x.cast("string")), F.lit(""))


def _rate(hits: Column, n: Column, all_hits: Column, all_n: Column) -> Column:
    prior = F.when(all_n > 0, all_hits / all_n)
    return (hits + PRIOR_ROWS * prior) / (n + PRIOR_ROWS)


@dataclass
class TargetRates:
    """``counts`` has one row per column, level and fold: its rows ``n`` and their positive labels ``hits``."""

    columns: list[str]
    counts: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], fold: Column, label: str, location: str) -> TargetRates:
        """Count the levels of ``columns`` and store the counts under ``location``."""
        levels = F.array(*[F.struct(F.lit(c).alias("column_name"), _level(df, c).alias("level")) for c in columns])
        df.select(fold.alias("fold"), F.col(label).cast("long").alias("hit"), F.inline(levels)).groupBy(
            "column_name", "level", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits")).write.parquet(location)
        return cls.load(df.sparkSession, location, columns)

    @classmethod
    def load(cls, spark: SparkSession, location: str, columns: list[str]) -> TargetRates:
        return cls(list(columns), spark.read.parquet(location))

    def _totals(self) -> dict[int, tuple[int, int]]:
        rows = self.counts.where(F.col("column_name") == self.columns[0]).groupBy("fold").agg(F.sum("n"), F.sum("hits")).collect()
        return {r[0]: (r[1], r[2]) for r in rows}

    def _encode(self, df: DataFrame, rates: DataFrame, by: list[str], unseen: Column) -> DataFrame:
        for c in self.columns:
            own = rates.where(F.col("column_name") == c).select(F.col("level").alias("_level"), *by, F.col("rate").alias("_rate"))
            df = df.withColumn("_level", _level(df, c)).join(own, ["_level", *by], "left").withColumn(
                f"{c}_rate", F.coalesce("_rate", unseen)).drop("_level", "_rate")
        return df

    def encode_training(self, df: DataFrame, fold: Column) -> DataFrame:
        """``df`` with ``<column>_rate`` from the other folds; NULL if these have no rows."""
        totals = self._totals()
        n, hits = (sum(t[i] for t in totals.values()) for i in (0, 1))
        rest = df.sparkSession.createDataFrame([(f, n - own[0], hits - own[1]) for f, own in totals.items()] or [(0, 0, 0)],
                                               "_fold int, all_n long, all_hits long")
        whole = self.counts.groupBy("column_name", "level").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        own = self.counts.select("column_name", "level", F.col("fold").cast("int").alias("_fold"), F.col("n").alias("own_n"),
                                 F.col("hits").alias("own_hits"))
        rates = own.join(whole, ["column_name", "level"]).join(F.broadcast(rest), "_fold").select(  # a row for each fold
            "column_name", "level", "_fold",
            _rate(F.col("hits") - F.col("own_hits"), F.col("n") - F.col("own_n"), F.col("all_hits"), F.col("all_n")).alias("rate"))
        return self._encode(df.withColumn("_fold", fold.cast("int")), rates, ["_fold"], F.lit(None).cast("double")).drop("_fold")

    def encode_new(self, df: DataFrame) -> DataFrame:
        """``df`` with ``<column>_rate`` from all folds; levels never seen get the overall share."""
        totals = self._totals().values()
        n, hits = sum(t[0] for t in totals), sum(t[1] for t in totals)
        rates = self.counts.groupBy("column_name", "level").agg(
            _rate(F.sum("hits"), F.sum("n"), F.lit(hits), F.lit(n)).alias("rate"))
        return self._encode(df, rates, [], F.lit(hits / n if n else None).cast("double"))
