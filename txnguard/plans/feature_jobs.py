"""Feature jobs: category encoders, scalers, principal components and the full
training feature state, fitted on payments and applied to later rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time as tf
from ..operators import cleaning, encoders, ranking
from ..operators.scaling import ScalerStats, array_of, fit_pca
from ..session import compile_wide_rows, work_dir
from ..sources.tables import (IDENTITIES, KEY, LABEL, NEW_IDENTITIES, NEW_PAYMENTS, PAYMENTS, TIME,
                              read_table)
from . import stages
from .features import FeatureState, fit_features

# --------------------------------------------------------------------------- encoders


def _payments_categorical(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    df = read_table(spark, data_dir, PAYMENTS)
    return df, cleaning.categorical_columns(df)


def _save_rows(spark: SparkSession, rows: DataFrame, name: str, location: str | None) -> str:
    loc = location or work_dir(spark, name)
    rows.coalesce(1).write.mode("errorifexists").parquet(loc)
    return loc


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    df, cats = _payments_categorical(spark, data_dir)
    return encoders.level_frequencies(df, cats)


def fit_rare_levels(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> encoders.RareLevelGrouper:
    df, cats = _payments_categorical(spark, data_dir)
    return encoders.RareLevelGrouper.fit(df, cats, threshold)


def rare_label_fit(spark: SparkSession, data_dir: str, threshold: float = 0.01,
                   state_location: str | None = None) -> DataFrame:
    """Kept levels per string column (share strictly above the threshold), stored as state."""
    df, cats = _payments_categorical(spark, data_dir)
    kept = encoders.level_frequencies(df, cats).where(F.col("frequency") > F.lit(threshold)) \
        .select("column_name", "level", "frequency")
    loc = _save_rows(spark, kept, "kept-levels", state_location)
    return spark.read.parquet(loc)


def rare_label_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    grouper = fit_rare_levels(spark, data_dir)
    new = read_table(spark, data_dir, NEW_PAYMENTS)
    cats = list(grouper.kept)
    return new.select(KEY, "received_at", *[grouper.column(c).alias(c) for c in cats])


def _grouped_payments(spark: SparkSession, data_dir: str):
    grouper = fit_rare_levels(spark, data_dir)
    df = read_table(spark, data_dir, PAYMENTS)
    return grouper, grouper.transform(df), list(grouper.kept)


def frequency_fit(spark: SparkSession, data_dir: str, state_location: str | None = None) -> DataFrame:
    """Share of all rows of each grouped level, stored as the frequency-encoding state."""
    _, grouped, cats = _grouped_payments(spark, data_dir)
    table = encoders.frequency_state_rows(grouped, cats)
    loc = _save_rows(spark, table, "level-frequencies", state_location)
    return spark.read.parquet(loc)


def frequency_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    grouper, grouped, cats = _grouped_payments(spark, data_dir)
    enc = encoders.FrequencyEncoder.fit(grouped, cats)
    new = read_table(spark, data_dir, NEW_PAYMENTS).select(KEY, "received_at", *cats)
    return enc.transform(grouper.transform(new))


def unseen_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of new rows outside the training keep set, with their row counts."""
    grouper = fit_rare_levels(spark, data_dir)
    cats = list(grouper.kept)
    kept = spark.createDataFrame([(c, lv) for c, lvs in grouper.kept.items() for lv in lvs],
                                 "column_name string, level string")
    new_counts = encoders.level_counts(read_table(spark, data_dir, NEW_PAYMENTS), cats, include_null=True)
    train_levels = encoders.level_counts(read_table(spark, data_dir, PAYMENTS), cats) \
        .select("column_name", "level", F.lit(True).alias("seen"))
    outside = new_counts.join(F.broadcast(kept), ["column_name", "level"], "left_anti")
    return outside.join(train_levels, ["column_name", "level"], "left").select(
        "column_name", "level", "row_count",
        F.when(F.col("level").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("seen"), F.lit(False))).alias("seen_in_training"),
    )


# --------------------------------------------------------------------------- scalers


@dataclass
class ImputedMatrix:
    """The numeric columns of payments (except id and label) with gaps filled by exact medians."""

    columns: list[str]
    fills: cleaning.FillValues

    @classmethod
    def fit(cls, payments: DataFrame) -> "ImputedMatrix":
        cols = cleaning.numeric_columns(payments, exclude=(KEY, LABEL))
        return cls(cols, cleaning.fit_fill_values(payments, cols))

    def rows(self, df: DataFrame, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
        # as doubles before filling, since the median of whole numbers may lie half-way
        numbers = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in self.columns])
        return cleaning.FillValues(self.fills.values, dict.fromkeys(self.columns, "double")).apply(numbers)


def _matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ImputedMatrix, ScalerStats]:
    payments = read_table(spark, data_dir, PAYMENTS)
    m = ImputedMatrix.fit(payments)
    rows = m.rows(payments, (KEY, LABEL))
    return rows, m, ScalerStats.fit(rows, m.columns)


def _store_scaler(spark: SparkSession, stats: ScalerStats, location: str | None) -> str:
    rows = [(c, i + 1, stats.mean[i], stats.sd[i], stats.min[i], stats.max[i]) for i, c in enumerate(stats.columns)]
    df = spark.createDataFrame(rows, "column_name string, position int, mean double, sd_pop double, "
                                     "min_value double, max_value double")
    return _save_rows(spark, df, "scaler", location)


def standard_scale(spark: SparkSession, data_dir: str, state_location: str | None = None) -> DataFrame:
    rows, _, stats = _matrix(spark, data_dir)
    _store_scaler(spark, stats, state_location)
    return rows.select(KEY, array_of(stats.standardised()).alias("scaled"))


def minmax_scale(spark: SparkSession, data_dir: str, state_location: str | None = None) -> DataFrame:
    """Fit min / max on payments, apply to new rows (gaps filled with the payments medians)."""
    _, m, stats = _matrix(spark, data_dir)
    _store_scaler(spark, stats, state_location)
    new = m.rows(read_table(spark, data_dir, NEW_PAYMENTS), (KEY,))
    return new.select(KEY, array_of(stats.minmax()).alias("scaled"))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, stats = _matrix(spark, data_dir)
    rows = [(c, i + 1, stats.mean[i], stats.sd[i], stats.min[i], stats.max[i]) for i, c in enumerate(stats.columns)]
    return spark.createDataFrame(rows, "column_name string, position int, mean double, sd_pop double, "
                                       "min_value double, max_value double")


def _standardised(spark: SparkSession, data_dir: str):
    rows, m, stats = _matrix(spark, data_dir)
    z = rows.select(KEY, LABEL, array_of(stats.standardised()).alias("z"))
    return z, m, stats


def _pca(spark: SparkSession, data_dir: str, k: int = 64):
    z, m, stats = _standardised(spark, data_dir)
    n = stats.count
    model = fit_pca(z, "z", m.columns, min(k, n, len(m.columns)), centre=False)
    return z, model


def pca_fit(spark: SparkSession, data_dir: str, state_location: str | None = None) -> DataFrame:
    _, model = _pca(spark, data_dir)
    rows = [(i, c, float(model.components[i, j]), float(model.variances[i]))
            for i in range(model.k) for j, c in enumerate(model.columns)]
    df = spark.createDataFrame(rows, "component int, column_name string, loading double, variance double")
    state = spark.createDataFrame([(i, c, float(model.components[i, j]), float(model.variances[i]), float(model.mean[j]))
                                   for i in range(model.k) for j, c in enumerate(model.columns)],
                                  "component int, column_name string, loading double, variance double, mean double")
    _save_rows(spark, state, "pca", state_location)
    return df


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    z, model = _pca(spark, data_dir)
    return model.transform(z, "z", "pca").select(KEY, "pca")


class ScaleReduce:
    """Standardise, then min-max by the standardised training range; fit before transform."""

    def __init__(self) -> None:
        self.stats: ScalerStats | None = None
        self.columns: list[str] = []

    def fit(self, df: DataFrame, columns: list[str]) -> "ScaleReduce":
        self.stats = ScalerStats.fit(df, columns)
        self.columns = list(columns)
        return self

    def transform(self, df: DataFrame, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
        if self.stats is None:
            raise RuntimeError("ScaleReduce.transform called before fit")
        from ..operators.scaling import minmax_of_standardised
        z = self.stats.standardised([F.col(c) for c in self.columns])
        return df.select(*keep, array_of(minmax_of_standardised(self.stats, z)).alias("scaled"))


def scale_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, m, _ = _matrix(spark, data_dir)
    return ScaleReduce().fit(rows, m.columns).transform(rows)


def gmm_score_one_component(spark: SparkSession, data_dir: str, reg: float = 1e-6) -> DataFrame:
    """Negative log-likelihood under one diagonal Gaussian fitted to the standardised features."""
    rows, m, stats = _matrix(spark, data_dir)
    z = stats.standardised()
    zdf = rows.select(KEY, LABEL, *[c.alias(f"z{i}") for i, c in enumerate(z)])
    d = len(z)
    aggs = []
    for i in range(d):
        aggs += [F.avg(f"z{i}").alias(f"m{i}"), F.var_pop(f"z{i}").alias(f"v{i}")]
    r = zdf.agg(*aggs).collect()[0]
    terms = []
    for i in range(d):
        mu, v = r[f"m{i}"], r[f"v{i}"] + reg
        terms.append(F.lit(math.log(2 * math.pi * v)) + (F.col(f"z{i}") - F.lit(mu)) ** 2 / F.lit(v))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return zdf.select(KEY, LABEL, (F.lit(0.5) * total).alias("gmm_score"))


# --------------------------------------------------------------------------- training feature state


@dataclass
class TrainingFeatures:
    cleaned: DataFrame
    clean_state: stages.CleanState
    state: FeatureState
    root: str


def prepare_training(spark: SparkSession, data_dir: str, root: str | None = None,
                     pca_components: int | None = 64, before: int | None = None) -> TrainingFeatures:
    """Processed training stage plus the fitted (and saved) feature state.

    ``before`` trains only on payments earlier than that time offset.
    """
    compile_wide_rows(spark)
    root = root or work_dir(spark, "train")
    fact = read_table(spark, data_dir, PAYMENTS)
    if before is not None:
        fact = fact.where(F.col(TIME) < before)
    side = read_table(spark, data_dir, IDENTITIES)
    cleaned, cstate = stages.build_processed_stage(spark, fact, side, f"{root}/stage", KEY)
    state = fit_features(cleaned, cstate, key=KEY, label=LABEL, time_col=TIME, pca_components=pca_components)
    state.save(spark, f"{root}/features")
    return TrainingFeatures(cleaned, cstate, state, root)


def new_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.joined_rows(read_table(spark, data_dir, NEW_PAYMENTS), read_table(spark, data_dir, NEW_IDENTITIES), KEY)


def feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = prepare_training(spark, data_dir)
    out = tr.state.transform(tr.cleaned, keep=[KEY, LABEL])
    return out.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "features")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = prepare_training(spark, data_dir, pca_components=None)
    out = tr.state.transform(tr.cleaned, keep=[KEY, LABEL], chain="raw")
    return out.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "features")


def feature_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = prepare_training(spark, data_dir, pca_components=None)
    state = FeatureState.load(spark, f"{tr.root}/features")
    return state.transform(new_joined(spark, data_dir), keep=[KEY, "received_at"])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature state, reload it in a new session and apply it to new rows."""
    tr = prepare_training(spark, data_dir)
    fresh = spark.newSession()
    state = FeatureState.load(fresh, f"{tr.root}/features")
    return state.transform(new_joined(fresh, data_dir), keep=[KEY, "received_at"])


def feature_pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = prepare_training(spark, data_dir)
    out = tr.state.projected(tr.cleaned, keep=[KEY, LABEL])
    return out.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "pca")


HOLDOUT_BITS = 12


def holdout_flags(df: DataFrame, key: str = KEY, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly floor(fraction * N) rows flagged ``is_validation``, chosen by a seeded hash.

    The rows with the smallest (hash(seed, key), key) are taken; the choice depends only on the
    seed and the ids, never on partitioning.  Counts of ``2**HOLDOUT_BITS`` hash ranges show the
    range in which the choice ends, and only that range is ranked.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    part = F.shiftrightunsigned(h, 64 - HOLDOUT_BITS)
    counts = sorted((r["part"], r["count"]) for r in df.groupBy(part.alias("part")).count().collect())
    n = sum(c for _, c in counts)
    if n < 10:
        raise ValueError(f"holdout split needs at least 10 rows, got {n}")
    left = int(math.floor(fraction * n))
    for end, rows in counts:
        if left <= rows:
            break
        left -= rows
    whole = df.where(part != end).withColumn("is_validation", part < end)
    edge = ranking.ordered_positions(df.where(part == end).withColumn("_h", h), [F.col("_h").asc(), F.col(key).asc()])
    return whole.unionByName(edge.withColumn("is_validation", F.col(ranking.RANK) <= left).drop("_h", ranking.RANK))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    tr = prepare_training(spark, data_dir, pca_components=None)
    return holdout_flags(tr.cleaned.select(KEY), KEY, 0.1, seed).select(KEY, "is_validation")


# --------------------------------------------------------------------------- flagship check


ZSCORE_NUMERIC = ("amount", "dist1", "c1", "c13", "d1")
ZSCORE_CATEGORICAL = ("product_cd", "card4", "p_emaildomain")


def zscore_lift(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Rank payments by their sum of squared z-scores; precision, prevalence and lift in the top 1 %.

    Features: a few numeric columns (gaps filled with exact medians), the cyclic
    hour, and the share of rows holding each row's category value (NULL counted as
    its own value).  The category shares are joined back from a written
    aggregate, whose size Spark knows when it chooses the join.
    """
    df = read_table(spark, data_dir, PAYMENTS)
    fills = cleaning.fit_fill_values(df, list(ZSCORE_NUMERIC))
    base = fills.apply(df.select(KEY, LABEL, TIME, *ZSCORE_NUMERIC, *ZSCORE_CATEGORICAL))
    hour = tf.hour_of_day(tf.offset_timestamp(F.col(TIME)))
    base = base.select("*", tf.hour_sin(hour).alias("hour_sin"), tf.hour_cos(hour).alias("hour_cos"))
    counts = encoders.level_counts(base, list(ZSCORE_CATEGORICAL), include_null=True)
    location = work_dir(spark, "level-shares")
    counts.select("column_name", "level", (F.col("row_count") / F.lit(df.count())).alias("share")).write.parquet(location)
    shares = spark.read.parquet(location)
    for c in ZSCORE_CATEGORICAL:
        side = shares.where(F.col("column_name") == c).select(F.col("level").alias(f"_{c}_lvl"),
                                                               F.col("share").alias(f"{c}_share"))
        base = base.join(side, base[c].eqNullSafe(side[f"_{c}_lvl"]), "left").drop(f"_{c}_lvl")
    feats = [*ZSCORE_NUMERIC, "hour_sin", "hour_cos", *[f"{c}_share" for c in ZSCORE_CATEGORICAL]]
    stats = ScalerStats.fit(base, feats)
    z = stats.standardised()
    score = z[0] * z[0]
    for e in z[1:]:
        score = score + e * e
    scored = base.select(KEY, F.col(LABEL).cast("long").alias(LABEL), score.alias("score"))
    res = ranking.hits_at_fractions(scored, "score", KEY, LABEL, [fraction])[0]
    prevalence = scored.agg(F.avg(F.col(LABEL).cast("double"))).collect()[0][0]
    precision = res["hits"] / res["k"]
    lift = None if not prevalence else precision / prevalence
    return spark.createDataFrame([(res["n"], res["k"], res["hits"], precision, prevalence, lift)],
                                 "n bigint, k bigint, hits bigint, precision double, prevalence double, lift double")


# --------------------------------------------------------------------------- equivalent SQL
# DuckDB statements of the same results over the input tables registered as views;
# the tests compare the jobs with them.

_PAYMENT_LEVELS_SQL = """
long AS (
  SELECT 'product_cd' AS column_name, product_cd AS level FROM payments
  UNION ALL SELECT 'card4', card4 FROM payments
  UNION ALL SELECT 'card6', card6 FROM payments
  UNION ALL SELECT 'p_emaildomain', p_emaildomain FROM payments
  UNION ALL SELECT 'r_emaildomain', r_emaildomain FROM payments
  UNION ALL SELECT 'm1', m1 FROM payments
  UNION ALL SELECT 'm2', m2 FROM payments
  UNION ALL SELECT 'm3', m3 FROM payments
  UNION ALL SELECT 'm4', m4 FROM payments
  UNION ALL SELECT 'm5', m5 FROM payments
  UNION ALL SELECT 'm6', m6 FROM payments
),
counts AS (
  SELECT column_name, level, COUNT(*) AS row_count FROM long WHERE level IS NOT NULL GROUP BY column_name, level
),
freq AS (
  SELECT column_name, level, CAST(row_count AS BIGINT) AS row_count,
         row_count / SUM(row_count) OVER (PARTITION BY column_name) AS frequency
  FROM counts
)
"""

LEVEL_FREQUENCIES_SQL = "WITH " + _PAYMENT_LEVELS_SQL + "SELECT * FROM freq"

RARE_LABEL_FIT_SQL = "WITH " + _PAYMENT_LEVELS_SQL + "SELECT column_name, level, frequency FROM freq WHERE frequency > 0.01"

ZSCORE_LIFT_SQL = """
WITH med AS (
  SELECT median(amount) FILTER (WHERE NOT isnan(amount)) AS amount,
         median(dist1) FILTER (WHERE NOT isnan(dist1)) AS dist1,
         median(c1) FILTER (WHERE NOT isnan(c1)) AS c1,
         median(c13) FILTER (WHERE NOT isnan(c13)) AS c13,
         median(d1) FILTER (WHERE NOT isnan(d1)) AS d1
  FROM payments
),
base AS (
  SELECT p.txn_id, CAST(p.is_fraud AS BIGINT) AS is_fraud,
         COALESCE(CASE WHEN isnan(p.amount) THEN NULL ELSE p.amount END, med.amount) AS f1,
         COALESCE(CASE WHEN isnan(p.dist1) THEN NULL ELSE p.dist1 END, med.dist1) AS f2,
         COALESCE(CASE WHEN isnan(p.c1) THEN NULL ELSE p.c1 END, med.c1) AS f3,
         COALESCE(CASE WHEN isnan(p.c13) THEN NULL ELSE p.c13 END, med.c13) AS f4,
         COALESCE(CASE WHEN isnan(p.d1) THEN NULL ELSE p.d1 END, med.d1) AS f5,
         sin(2 * pi() * hour(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(p.txn_dt)) / 24) AS f6,
         cos(2 * pi() * hour(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(p.txn_dt)) / 24) AS f7,
         COUNT(*) OVER (PARTITION BY p.product_cd) / COUNT(*) OVER () AS f8,
         COUNT(*) OVER (PARTITION BY p.card4) / COUNT(*) OVER () AS f9,
         COUNT(*) OVER (PARTITION BY p.p_emaildomain) / COUNT(*) OVER () AS f10
  FROM payments p, med
),
st AS (
  SELECT avg(f1) m1, avg(f2) m2, avg(f3) m3, avg(f4) m4, avg(f5) m5, avg(f6) m6, avg(f7) m7, avg(f8) m8, avg(f9) m9, avg(f10) m10,
         stddev_pop(f1) s1, stddev_pop(f2) s2, stddev_pop(f3) s3, stddev_pop(f4) s4, stddev_pop(f5) s5,
         stddev_pop(f6) s6, stddev_pop(f7) s7, stddev_pop(f8) s8, stddev_pop(f9) s9, stddev_pop(f10) s10
  FROM base
),
z AS (
  SELECT txn_id, is_fraud,
         power((f1 - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END, 2) + power((f2 - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END, 2)
       + power((f3 - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END, 2) + power((f4 - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END, 2)
       + power((f5 - m5) / CASE WHEN s5 = 0 THEN 1 ELSE s5 END, 2) + power((f6 - m6) / CASE WHEN s6 = 0 THEN 1 ELSE s6 END, 2)
       + power((f7 - m7) / CASE WHEN s7 = 0 THEN 1 ELSE s7 END, 2) + power((f8 - m8) / CASE WHEN s8 = 0 THEN 1 ELSE s8 END, 2)
       + power((f9 - m9) / CASE WHEN s9 = 0 THEN 1 ELSE s9 END, 2) + power((f10 - m10) / CASE WHEN s10 = 0 THEN 1 ELSE s10 END, 2)
         AS score
  FROM base, st
),
ranked AS (SELECT is_fraud, ROW_NUMBER() OVER (ORDER BY score DESC, txn_id) AS r FROM z),
total AS (SELECT COUNT(*) AS n, AVG(CAST(is_fraud AS DOUBLE)) AS prevalence FROM payments),
top AS (SELECT SUM(is_fraud) AS hits FROM ranked, total WHERE r <= GREATEST(1, FLOOR(n * 0.01)))
SELECT CAST(n AS BIGINT) AS n, CAST(GREATEST(1, FLOOR(n * 0.01)) AS BIGINT) AS k, CAST(COALESCE(hits, 0) AS BIGINT) AS hits,
       COALESCE(hits, 0) / GREATEST(1, FLOOR(n * 0.01)) AS precision, prevalence,
       CASE WHEN prevalence = 0 THEN NULL ELSE (COALESCE(hits, 0) / GREATEST(1, FLOOR(n * 0.01))) / prevalence END AS lift
FROM total, top
"""


# --------------------------------------------------------------------------- drift


def drift_rows(train: DataFrame, new: DataFrame, names: list[str], bins: int = 10,
               accuracy: int = 10_000, eps: float = 1e-4) -> DataFrame:
    """Per feature: mean and deviation in both windows and the population stability index.

    ``train`` and ``new`` hold a ``features`` array in the order of ``names``.  Bin
    edges are the training deciles (from a mergeable sketch); both windows are
    counted per (feature, bin) with one partial aggregation each, so only
    features x bins rows are shuffled.  PSI = sum over bins of
    (q - p) * ln(q / p), with shares floored at ``eps``.
    """
    spark = train.sparkSession
    d = len(names)
    qs = [b / bins for b in range(1, bins)]
    edge_row = train.agg(*[F.percentile_approx(F.col("features")[i], qs, accuracy).alias(f"e{i}")
                           for i in range(d)]).collect()[0]
    edges = [sorted(set(edge_row[f"e{i}"] or [])) for i in range(d)]

    def binned(df: DataFrame, side: str) -> DataFrame:
        cells = []
        for i in range(d):
            x = F.col("features")[i]
            b = F.lit(0)
            for e in edges[i]:
                b = b + F.when(x > F.lit(float(e)), 1).otherwise(0)
            cells.append(F.struct(F.lit(i).alias("f"), b.alias("bin"), x.alias("x")))
        long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.f", "c.bin", "c.x")
        return long.groupBy("f", "bin").agg(F.count(F.lit(1)).alias(f"n_{side}"),
                                            F.sum("x").alias(f"s_{side}"), F.sum(F.col("x") * F.col("x")).alias(f"q_{side}"))

    cells = binned(train, "t").join(binned(new, "n"), ["f", "bin"], "full_outer").fillna(0)
    totals = cells.groupBy("f").agg(
        F.sum("n_t").alias("nt"), F.sum("n_n").alias("nn"), F.sum("s_t").alias("st"), F.sum("s_n").alias("sn"),
        F.sum("q_t").alias("qt"), F.sum("q_n").alias("qn"))
    joined = cells.join(F.broadcast(totals), "f")
    p = F.greatest(F.col("n_t") / F.col("nt"), F.lit(eps))
    q = F.greatest(F.col("n_n") / F.col("nn"), F.lit(eps))
    psi = joined.groupBy("f").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    name_df = F.broadcast(spark.createDataFrame(list(enumerate(names)), "f int, feature string"))
    stats = totals.select(
        "f",
        (F.col("st") / F.col("nt")).alias("train_mean"),
        F.sqrt(F.greatest(F.col("qt") / F.col("nt") - (F.col("st") / F.col("nt")) ** 2, F.lit(0.0))).alias("train_sd"),
        (F.col("sn") / F.col("nn")).alias("new_mean"),
        F.sqrt(F.greatest(F.col("qn") / F.col("nn") - (F.col("sn") / F.col("nn")) ** 2, F.lit(0.0))).alias("new_sd"),
    )
    return (stats.join(psi, "f").join(name_df, "f")
            .select(F.col("f").alias("position"), "feature", "train_mean", "train_sd", "new_mean", "new_sd", "psi"))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature drift from the training window to the new window, on the raw (unscaled) features."""
    tr = prepare_training(spark, data_dir, pca_components=None)
    train = tr.state.transform(tr.cleaned, chain="raw")
    new = tr.state.transform(new_joined(spark, data_dir), chain="raw")
    return drift_rows(train, new, tr.state.features)
