"""Kolmogorov-Smirnov distances between a reference sample and later groups of rows.

The distance is the largest gap between two distribution functions.  Equal values are counted
first, so a value that many rows share is one row afterwards.  Running counts over the sorted
values of each feature, computed by range partitions, then give both functions at every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import ordered_positions

#: Below this argument the probability differs from 1 by less than 1e-12; above it 30 terms are enough.
_CERTAIN = 0.2
_TERMS = 30


def ks_probability(distance: Column, n: Column, m: Column) -> Column:
    """Asymptotic probability of at least this distance between samples of ``n`` and ``m`` rows of one distribution."""
    scaled = distance * F.sqrt(n.cast("double") * m / (n + m))
    terms = F.transform(F.sequence(F.lit(1), F.lit(_TERMS)), lambda j: F.when(j % 2 == 1, 1.0).otherwise(-1.0) * F.exp(
        -2.0 * j * j * scaled * scaled))
    return F.when(scaled < _CERTAIN, F.lit(1.0)).otherwise(2 * F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))


def ks_distances(reference: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """One row per ``group`` and ``feature``: ``n_reference``, ``n_group`` and ``ks``.

    Both inputs have ``feature`` and ``value``; ``groups`` also has the column ``group``, of
    which it may hold a few hundred different values.
    """
    names = sorted(r[0] for r in groups.select(group).distinct().collect())
    if not names:
        return reference.select(F.lit(None).cast(groups.schema[group].dataType).alias(group), "feature", F.lit(0).cast("long").alias(
            "n_reference"), F.lit(0).cast("long").alias("n_group"), F.lit(0.0).alias("ks")).limit(0)
    both = reference.select("feature", "value", F.lit(-1).alias("of")).union(groups.select(
        "feature", "value", F.array_position(F.array(*[F.lit(x) for x in names]), F.col(group)).cast("int") - 1))
    columns = ["reference", *(f"group{i}" for i in range(len(names)))]
    counts = both.groupBy("feature", (F.col("value") + 0.0).alias("value")).agg(
        *(F.count_if(F.col("of") == i - 1).alias(c) for i, c in enumerate(columns)))
    running = ordered_positions(counts, [F.col("value").asc()], ["feature"], sums=columns)
    totals = running.groupBy("feature").agg(*(F.sum(c).alias(f"n_{c}") for c in columns))
    share = {c: F.col(f"cum_{c}") / F.nullif(F.col(f"n_{c}"), F.lit(0)) for c in columns}
    gaps = running.select("feature", *(f"cum_{c}" for c in columns)).join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.first("n_reference").alias("n_reference"),
        *(e for c in columns[1:] for e in (F.first(f"n_{c}").alias(f"n_{c}"), F.max(F.abs(share["reference"] - share[c])).alias(f"ks_{c}"))))
    return gaps.select("feature", "n_reference", F.inline(F.array(*[
        F.struct(F.lit(x).alias(group), F.col(f"n_{c}").alias("n_group"), F.col(f"ks_{c}").alias("ks"))
        for x, c in zip(names, columns[1:], strict=True)]))).where("n_group > 0").select(
        group, "feature", "n_reference", "n_group", "ks")
