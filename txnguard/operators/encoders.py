"""Category encoders: level shares, rare-level grouping and frequency encoding.

Level counts come from one unpivot and one ``groupBy(column, level)``: the
aggregate is partial on the map side, so a level holding a third of all rows
costs one row per map task, not a hot reducer.  Per-column totals are derived from
the aggregated counts (not a second pass) and joined back as a broadcast table
whose size is bounded by the number of columns.

Fitted state is small by construction: a level is kept only when its share is
strictly above the threshold, so at most ``1/threshold`` levels per column survive;
after grouping, the frequency map holds those levels plus ``__rare__``.  The
transform is therefore a literal ``CASE``/map lookup inside one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RARE_TOKEN = "__rare__"
DEFAULT_THRESHOLD = 0.01


def _unpivot_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
    ).alias("p")
    return df.select(pairs).select("p.column_name", "p.level")


def level_counts(df: DataFrame, cols: list[str], include_null: bool = False) -> DataFrame:
    """(column_name, level, row_count) for every distinct level of each column."""
    long = _unpivot_levels(df, cols)
    if not include_null:
        long = long.where(F.col("level").isNotNull())
    return long.groupBy("column_name", "level").agg(F.count("*").alias("row_count"))


def level_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Share of each non-null level among the non-null values of its column."""
    counts = level_counts(df, cols)
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("_total"))
    return (
        counts.join(F.broadcast(totals), "column_name")
        .select("column_name", "level", "row_count", (F.col("row_count") / F.col("_total")).alias("frequency"))
    )


@dataclass
class RareLevelGrouper:
    """Kept levels per column; any other value (unseen or null) becomes ``__rare__``."""

    kept: dict[str, list[str]]
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], threshold: float = DEFAULT_THRESHOLD) -> "RareLevelGrouper":
        freq = level_frequencies(df, cols).where(F.col("frequency") > F.lit(threshold))
        rows = freq.select("column_name", "level").collect()
        kept: dict[str, list[str]] = {c: [] for c in cols}
        for r in rows:
            kept[r["column_name"]].append(r["level"])
        return cls({c: sorted(v) for c, v in kept.items()}, threshold)

    def column(self, c: str):
        levels = self.kept.get(c, [])
        if not levels:
            return F.lit(RARE_TOKEN)
        return F.when(F.col(c).isin(levels), F.col(c)).otherwise(F.lit(RARE_TOKEN))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[self.column(c).alias(c) if c in self.kept else F.col(c) for c in df.columns])


@dataclass
class FrequencyEncoder:
    """Level -> share of all rows, learned per column; appended as ``<col>_freq`` (float)."""

    freqs: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], max_levels: int = 100_000) -> "FrequencyEncoder":
        """Share of each non-null level among the non-null values; group rare levels first.

        The learned map travels inside the plan, so its size is checked.
        """
        counts = level_counts(df, cols)
        n_levels = counts.count()
        if n_levels > max_levels:
            raise ValueError(f"{n_levels} levels exceed {max_levels}; group rare levels before encoding")
        totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("_total"))
        rows = (
            counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "level", (F.col("row_count") / F.col("_total")).alias("frequency"))
            .collect()
        )
        freqs: dict[str, dict[str, float]] = {c: {} for c in cols}
        for r in rows:
            if r["level"] is not None:
                freqs[r["column_name"]][r["level"]] = float(r["frequency"])
        return cls(freqs)

    def column(self, c: str):
        table = self.freqs.get(c, {})
        if not table:
            return F.lit(0.0).cast("float")
        items = sorted(table.items())
        lookup = F.create_map(*[x for k, v in items for x in (F.lit(k), F.lit(v))])
        return F.coalesce(F.try_element_at(lookup, F.col(c)), F.lit(0.0)).cast("float")

    def output_columns(self) -> list[str]:
        return [f"{c}_freq" for c in self.freqs]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[self.column(c).alias(f"{c}_freq") for c in self.freqs])


def fit_grouping_and_frequencies(df: DataFrame, cols: list[str], threshold: float = DEFAULT_THRESHOLD
                                 ) -> tuple[RareLevelGrouper, FrequencyEncoder]:
    """Rare-level grouping and the frequency encoding of the grouped levels from ONE aggregate.

    A kept level keeps its own count; every other value, NULL included, falls into
    ``__rare__``, whose count is the column's row total minus the kept counts.  So
    the grouped frequencies follow from the raw level counts without a second pass.
    Only kept levels (at most 1/threshold per column) reach the driver.
    """
    counts = level_counts(df, cols, include_null=True)
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("_rows"),
        F.sum(F.when(F.col("level").isNotNull(), F.col("row_count")).otherwise(0)).alias("_non_null"))
    kept_rows = (
        counts.join(F.broadcast(totals), "column_name")
        .where(F.col("level").isNotNull() & (F.col("row_count") / F.col("_non_null") > F.lit(threshold)))
        .select("column_name", "level", "row_count", "_rows")
        .collect()
    )
    row_totals = {r["column_name"]: int(r["_rows"]) for r in totals.collect()}
    kept: dict[str, list[str]] = {c: [] for c in cols}
    freqs: dict[str, dict[str, float]] = {c: {} for c in cols}
    kept_sum: dict[str, int] = {c: 0 for c in cols}
    for r in kept_rows:
        c = r["column_name"]
        kept[c].append(r["level"])
        freqs[c][r["level"]] = r["row_count"] / r["_rows"]
        kept_sum[c] += int(r["row_count"])
    for c in cols:
        total = row_totals.get(c, 0)
        rare = total - kept_sum[c]
        if total and rare > 0:
            freqs[c][RARE_TOKEN] = rare / total
    grouper = RareLevelGrouper({c: sorted(v) for c, v in kept.items()}, threshold)
    return grouper, FrequencyEncoder(freqs)


def frequency_state_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, level, row_count, frequency) of an already grouped table (no NULL levels remain)."""
    counts = level_counts(df, cols)
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "level", "row_count", (F.col("row_count") / F.col("_total")).alias("frequency")
    )
