"""The joined and processed stages of one split (training or a later window).

* joined stage: every transaction left-joined to its identity rows, published
  atomically and reused when a complete one exists;
* processed stage: the joined stage with doubles narrowed to float, bigint columns
  narrowed by their whole-table range (or to float when they have gaps), numeric
  gaps (NULL or NaN) filled with the exact median after narrowing, and string gaps
  filled with ``'missing'``.  The medians are returned and stored as model state so
  scoring can reuse the training values.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..operators.joins import left_join
from ..sources import stage
from ..session import spread
from ..sources.tables import KEY

log = logging.getLogger(__name__)


def joined_rows(fact: DataFrame, side: DataFrame, key: str = KEY) -> DataFrame:
    return left_join(fact, side, key)


def build_joined_stage(
    fact: DataFrame,
    side: DataFrame,
    location: str,
    key: str = KEY,
    refresh: bool = False,
    log_counts: bool = True,
) -> tuple[DataFrame, bool]:
    """Publish the joined stage at ``location`` unless a complete one exists."""
    spark = fact.sparkSession

    def build() -> DataFrame:
        return spread(joined_rows(fact, side, key))

    rows, built = stage.build_or_reuse(spark, location, build, refresh=refresh)
    if log_counts:
        log.info("joined stage %s: fact=%d side=%d out=%d (built=%s)",
                 location, fact.count(), side.count(), rows.count(), built)
    return rows, built


@dataclass
class CleanState:
    """How a split was narrowed and which fill values it used."""

    narrowing: cleaning.NarrowingPlan
    fills: cleaning.FillValues
    categorical: list[str]

    def apply(self, df: DataFrame) -> DataFrame:
        out = self.narrowing.apply(df)
        out = self.fills.apply(out)
        return cleaning.fill_categorical(out, self.categorical)


def fit_clean(df: DataFrame, key: str = KEY, median: str = "exact") -> CleanState:
    """Decide narrowing from whole-table ranges, then medians of the narrowed values.

    The key becomes int if all its values fit, but never float, which would merge ids.
    """
    plan = cleaning.plan_narrowing(df)
    if plan.casts.get(key) == "float":
        del plan.casts[key]
    narrowed = plan.apply(df)
    numeric = cleaning.numeric_columns(narrowed, exclude=(key,))
    fills = cleaning.fit_fill_values(narrowed, numeric, method=median)
    return CleanState(plan, fills, cleaning.categorical_columns(narrowed))


def clean(df: DataFrame, key: str = KEY) -> tuple[DataFrame, CleanState]:
    state = fit_clean(df, key)
    return state.apply(df), state


def build_processed_stage(
    spark: SparkSession,
    fact: DataFrame,
    side: DataFrame,
    stage_root: str,
    key: str = KEY,
    refresh: bool = False,
) -> tuple[DataFrame, CleanState]:
    """Joined stage first (reused when complete), then the processed stage, published.

    The stage holds a narrowed key; the returned rows have it as bigint, as all inputs do.
    """
    joined, _ = build_joined_stage(fact, side, f"{stage_root}/joined", key, refresh=refresh)
    cleaned, state = clean(joined, key)
    stage.publish(spread(cleaned), f"{stage_root}/processed")
    rows = stage.read(spark, f"{stage_root}/processed")
    return rows.withColumn(key, F.col(key).cast("bigint")), state
