"""Exact ranking over the whole table, without gathering rows in one place.

``Window.orderBy`` without a partition, and ``orderBy(..).limit(k)`` with a ``k``
that grows with the table, both funnel rows through a single task.  Here an exact
global order is built from Spark's range partitioning instead:

1. ``repartitionByRange`` on the full sort key (group, order columns, then a
   random salt) samples key boundaries, so even one score value shared by a third
   of all rows is split across many partitions by its ids and the salt;
2. ``sortWithinPartitions`` orders each partition, and
   ``monotonically_increasing_id`` records every row's position inside it;
3. the result is checkpointed to the shared checkpoint folder, which cuts the
   lineage and freezes partition contents for the next two steps;
4. per (partition, group) counts and sums are tiny (at most partitions + groups
   rows); their running totals are the offsets of each partition;
5. a row's rank is its partition's offset plus its position in the partition.

Top-k selections first prune with a quantile sketch: rows below an approximate
threshold cannot be among the top k once at least k rows clear it, which is
checked exactly before ranking the survivors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, shuffle_partitions

RANK = "rank"
_SALT_SEED = 17
_BROADCAST_LIMIT = 2_000_000


def _fraction_k(n: int, frac: float) -> int:
    """k = max(1, floor(n * frac)) with the product taken in double precision."""
    return max(1, int(math.floor(n * frac)))


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    sums: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based, within ``group``) and ``cum_<c>`` running sums for ``sums``.

    ``order`` lists sort orders such as ``F.col('score').desc()``.  Rows that tie on
    every order column get distinct consecutive ranks in an arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or shuffle_partitions(spark)
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order) + [F.col("_salt").asc()]
    sorted_rows = (
        df.withColumn("_salt", F.rand(_SALT_SEED))
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    frozen = sorted_rows.checkpoint(eager=True)

    stat_aggs = [F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")]
    stat_aggs += [F.sum(s).alias(f"_s_{s}") for s in sums]
    stats = frozen.groupBy("_pid", *group).agg(*stat_aggs).collect()

    def gkey(r):
        return tuple(r[g] for g in group)

    stats = sorted(stats, key=lambda r: r["_pid"])
    running: dict[tuple, list] = {}
    offset_rows = []
    for r in stats:
        k = gkey(r)
        acc = running.setdefault(k, [0] + [0 for _ in sums])
        offset_rows.append((r["_pid"], *k, r["_first"], acc[0], *acc[1:]))
        acc[0] += r["_n"]
        for i, s in enumerate(sums):
            acc[i + 1] += r[f"_s_{s}"] or 0

    gfields = [frozen.schema[g] for g in group]
    sum_types = {s: frozen.schema[s].dataType.simpleString() for s in sums}
    ddl = ", ".join(
        ["_pid int"]
        + [f"`{f.name}` {f.dataType.simpleString()}" for f in gfields]
        + ["_first bigint", "_off bigint"]
        + [f"`_off_{s}` {'double' if sum_types[s] in ('double', 'float') else 'bigint'}" for s in sums]
    )
    offsets = spark.createDataFrame(offset_rows, ddl)
    if len(offset_rows) <= _BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    out = frozen.join(offsets, ["_pid", *group]).withColumn(
        RANK, F.col("_off") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    )
    if sums:
        w = Window.partitionBy("_pid", *group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for s in sums:
            out = out.withColumn(f"cum_{s}", F.sum(s).over(w) + F.col(f"_off_{s}"))
    drop = ["_salt", "_pid", "_pos", "_first", "_off"] + [f"_off_{s}" for s in sums]
    return out.drop(*drop)


def _group_counts(df: DataFrame, group: Sequence[str]) -> dict[tuple, int]:
    rows = df.groupBy(*group).count().collect() if group else [df.agg(F.count(F.lit(1)).alias("count")).collect()[0]]
    return {tuple(r[g] for g in group): int(r["count"]) for r in rows}


def top_fraction_rows(
    df: DataFrame,
    score: str,
    key: str,
    fractions: Sequence[float],
    group: Sequence[str] = (),
    accuracy: int = 2000,
) -> tuple[DataFrame, dict[tuple, int]]:
    """Rows among the top ``max(fractions)`` of each group by (score desc, key asc), ranked.

    Returns ``(ranked_rows, n_per_group)``; ``ranked_rows`` has ``rank`` and holds
    every row whose rank is at most ``k = max(1, floor(n * max(fractions)))``.
    """
    group = list(group)
    spark = df.sparkSession
    fmax = max(fractions)
    q = max(0.0, 1.0 - 1.25 * fmax - 3.0 / accuracy)
    aggs = [F.count(F.lit(1)).alias("_n"), F.percentile_approx(score, q, accuracy).alias("_t")]
    stat_rows = (df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)).collect()
    n_of = {tuple(r[g] for g in group): int(r["_n"]) for r in stat_rows}
    thresholds = {tuple(r[g] for g in group): r["_t"] for r in stat_rows}
    if not n_of:
        return df.withColumn(RANK, F.lit(None).cast("bigint")).limit(0), n_of

    def survivors_for(th: dict[tuple, float | None]) -> DataFrame:
        if group:
            gfields = [df.schema[g] for g in group]
            ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in gfields] + ["_t double"])
            tdf = spark.createDataFrame([(*k, None if v is None else float(v)) for k, v in th.items()], ddl)
            if len(th) <= _BROADCAST_LIMIT:
                tdf = F.broadcast(tdf)
            joined = df.join(tdf, group)
            return joined.where(F.col("_t").isNull() | (F.col(score) >= F.col("_t"))).drop("_t")
        t = th[()]
        return df if t is None else df.where(F.col(score) >= F.lit(t))

    surv = survivors_for(thresholds)
    cnt = _group_counts(surv, group)
    short = [g for g, n in n_of.items() if cnt.get(g, 0) < min(n, _fraction_k(n, fmax))]
    if short:
        for g in short:
            thresholds[g] = None
        surv = survivors_for(thresholds)

    ranked = ordered_positions(surv, [F.col(score).desc(), F.col(key).asc()], group)
    kdf_rows = [(*g, _fraction_k(n, fmax)) for g, n in n_of.items()]
    if group:
        gfields = [df.schema[g] for g in group]
        ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in gfields] + ["_k bigint"])
        kdf = F.broadcast(spark.createDataFrame(kdf_rows, ddl))
        ranked = ranked.join(kdf, group).where(F.col(RANK) <= F.col("_k")).drop("_k")
    else:
        ranked = ranked.where(F.col(RANK) <= F.lit(kdf_rows[0][-1]))
    return ranked, n_of


def hits_at_fractions(
    df: DataFrame,
    score: str,
    key: str,
    label: str,
    fractions: Sequence[float],
    group: Sequence[str] = (),
) -> list[dict]:
    """For each group and fraction: n, k and the number of label-1 rows in the top k."""
    group = list(group)
    ranked, n_of = top_fraction_rows(df, score, key, fractions, group)
    aggs = []
    ks_by_group = {g: [_fraction_k(n, f) for f in fractions] for g, n in n_of.items()}
    # ranks are compared with per-group k through a small broadcast table
    spark = df.sparkSession
    rows = []
    for g, ks in ks_by_group.items():
        rows.append((*g, *ks))
    if group:
        gfields = [df.schema[g] for g in group]
        ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in gfields]
                        + [f"_k{i} bigint" for i in range(len(fractions))])
        kdf = F.broadcast(spark.createDataFrame(rows, ddl))
        joined = ranked.join(kdf, group)
    else:
        joined = ranked
        for i, k in enumerate(ks_by_group[()]):
            joined = joined.withColumn(f"_k{i}", F.lit(k))
    for i in range(len(fractions)):
        aggs.append(F.sum(F.when(F.col(RANK) <= F.col(f"_k{i}"), F.col(label)).otherwise(0)).alias(f"h{i}"))
    res = (joined.groupBy(*group).agg(*aggs) if group else joined.agg(*aggs)).collect()
    hits = {tuple(r[g] for g in group): [int(r[f"h{i}"] or 0) for i in range(len(fractions))] for r in res}
    out = []
    for g, n in n_of.items():
        for i, f in enumerate(fractions):
            k = ks_by_group[g][i]
            h = hits.get(g, [0] * len(fractions))[i]
            out.append({"group": g, "fraction": f, "n": n, "k": k, "hits": h})
    return out


def average_precision(df: DataFrame, score: str, label: str, group: Sequence[str] = ()) -> DataFrame:
    """Non-interpolated average precision over distinct score values, per group.

    AP = sum over distinct t (descending) of (R(t) - R(t_prev)) * P(t); tied rows
    enter together.  0 when a group has no positives.
    """
    group = list(group)
    per_value = df.groupBy(*group, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("tp")
    )
    ranked = ordered_positions(per_value, [F.col(score).desc()], group, sums=["n", "tp"])
    contrib = ranked.select(*group, (F.col("tp") * (F.col("cum_tp") / F.col("cum_n"))).alias("c"), "tp")
    agg = contrib.groupBy(*group).agg(F.sum("c").alias("s"), F.sum("tp").alias("pos")) if group else \
        contrib.agg(F.sum("c").alias("s"), F.sum("tp").alias("pos"))
    return agg.select(
        *group,
        F.when(F.col("pos") > 0, F.col("s") / F.col("pos")).otherwise(F.lit(0.0)).alias("average_precision"),
    )


def precision_curve(
    df: DataFrame, score: str, key: str, label: str, group: Sequence[str] = (), steps: int = 1000
) -> DataFrame:
    """Precision in the top k = max(1, floor(n*m/steps)) rows for m = 1..steps, per group."""
    group = list(group)
    spark = df.sparkSession
    n_of = _group_counts(df, group)
    ranked = ordered_positions(df.select(*group, score, key, label), [F.col(score).desc(), F.col(key).asc()], group)
    gfields = [df.schema[g] for g in group]
    ndf = spark.createDataFrame(
        [(*g, n) for g, n in n_of.items()],
        ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in gfields] + ["_n bigint"]),
    )
    # smallest m whose cut reaches this rank: 1 for rank 1, else ceil(steps * rank / n)
    first_step = F.when(F.col(RANK) == 1, F.lit(1).cast("long")).otherwise(
        F.expr(f"({RANK} * {steps} + _n - 1) div _n")
    )
    if group:
        joined = ranked.join(F.broadcast(ndf), group)
    else:
        joined = ranked.withColumn("_n", F.lit(n_of[()]).cast("bigint"))
    per_step = joined.groupBy(*group, first_step.alias("m")).agg(F.sum(F.col(label).cast("long")).alias("h"))
    grid = F.broadcast(ndf).select(*group, "_n", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("m"))
    curve = grid.join(per_step, [*group, "m"], "left").fillna(0, subset=["h"])
    w = Window.partitionBy(*group).orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.greatest(F.lit(1).cast("long"), F.expr(f"(_n * m) div {steps}"))
    return curve.select(
        *group,
        F.col("m").cast("int").alias("permille"),
        k.alias("k"),
        (F.sum("h").over(w) / k).alias("precision"),
    )
