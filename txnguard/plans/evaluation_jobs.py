"""Evaluation jobs over a scored table: blends, top-k alerts and ranking metrics.

All metrics rank rows by (score descending, txn_id ascending) over the whole
table, with exact distributed ranking (``operators.ranking``); no job gathers a
data-sized set of rows in one task or on the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import blend as bl
from ..operators import ranking
from ..operators.search import grid_search_weights
from ..session import work_dir
from ..sources import scored as scored_io
from ..sources import weights as wio
from ..sources.tables import DETECTOR_SCORES, KEY, LABEL, WEIGHT_SETTINGS, read_table

log = logging.getLogger(__name__)

SCORE_NAMES = ("iso_score", "ae_score", "gmm_score", "ensemble_score")
TABLE_CUTS = ((1, 0.01), (5, 0.05), (10, 0.10))


def default_weights(spark: SparkSession, data_dir: str, setting_id: int = 1) -> tuple[float, float, float]:
    row = (read_table(spark, data_dir, WEIGHT_SETTINGS).where(F.col("setting_id") == setting_id)
           .select("w_iso", "w_ae", "w_gmm").collect())
    if not row:
        d = wio.DEFAULT_WEIGHTS
        return d["iso"], d["ae"], d["gmm"]
    return row[0]["w_iso"], row[0]["w_ae"], row[0]["w_gmm"]


def scored_with_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    w = default_weights(spark, data_dir)
    df = read_table(spark, data_dir, DETECTOR_SCORES)
    return df.select("*", bl.blend(*w).alias("ensemble_score"))


def long_scores(df: DataFrame, names=SCORE_NAMES) -> DataFrame:
    """(score_name, score, txn_id, is_fraud) for each score column: one row per input row and score."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("score_name"), F.col(n).cast("double").alias("score"))
                                for n in names])).alias("p")
    return df.select(KEY, F.col(LABEL).cast("long").alias(LABEL), pairs).select("p.score_name", "p.score", KEY, LABEL)


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_with_blend(spark, data_dir).select(KEY, LABEL, "ensemble_score")


def reweight_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score row re-blended under every weight setting.

    The settings are parameters and become constants of the plan;
    each row of scores is expanded once per setting.
    """
    settings = read_table(spark, data_dir, WEIGHT_SETTINGS)
    eff = _effective_settings(settings)
    rows = eff.collect()
    scores = read_table(spark, data_dir, DETECTOR_SCORES)
    blends = F.explode(F.array(*[
        F.struct(F.lit(r["setting_id"]).cast("long").alias("setting_id"),
                 bl.blend(r["w_iso"], r["w_ae"], r["w_gmm"]).alias("ensemble_score"))
        for r in rows
    ])).alias("b")
    return scores.select(KEY, blends).select("b.setting_id", KEY, "b.ensemble_score")


def _effective_settings(settings: DataFrame) -> DataFrame:
    w = bl.effective_weights(F.col("w_iso"), F.col("w_ae"), F.col("w_gmm"), F.col("normalise"))
    return settings.select("setting_id", w[0].alias("w_iso"), w[1].alias("w_ae"), w[2].alias("w_gmm"))


def top_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """The alert list: the top 1 % of rows by the default blend, in rank order."""
    df = ensemble_score(spark, data_dir)
    ranked, _ = ranking.top_fraction_rows(df, "ensemble_score", KEY, [fraction])
    return ranked.select(F.col("rank").cast("long").alias("rank"), KEY, LABEL, "ensemble_score")


def precision_at_k(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    df = long_scores(scored_with_blend(spark, data_dir))
    res = ranking.hits_at_fractions(df, "score", KEY, LABEL, [fraction], ["score_name"])
    rows = [(r["group"][0], r["k"], r["hits"], r["hits"] / r["k"]) for r in res]
    return spark.createDataFrame(rows, "score_name string, k bigint, hits bigint, precision double")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    df = long_scores(scored_with_blend(spark, data_dir))
    return ranking.average_precision(df, "score", LABEL, ["score_name"])


def precision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    df = long_scores(scored_with_blend(spark, data_dir))
    return ranking.precision_curve(df, "score", KEY, LABEL, ["score_name"], steps=1000)


def _precision_table_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    df = long_scores(scored_with_blend(spark, data_dir))
    res = ranking.hits_at_fractions(df, "score", KEY, LABEL, [f for _, f in TABLE_CUTS], ["score_name"])
    pct = {f: p for p, f in TABLE_CUTS}
    return [(r["group"][0], pct[r["fraction"]], r["k"], round(r["hits"] / r["k"], 6)) for r in res]


def precision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(_precision_table_rows(spark, data_dir),
                                 "score_name string, cut_pct int, k bigint, precision double")


def lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, DETECTOR_SCORES)
    prevalence = scores.agg(F.avg(F.col(LABEL).cast("double"))).collect()[0][0]
    df = ensemble_score(spark, data_dir)
    res = ranking.hits_at_fractions(df, "ensemble_score", KEY, LABEL, [0.01])[0]
    p1 = round(res["hits"] / res["k"], 6)
    lift = None if not prevalence else p1 / prevalence
    return spark.createDataFrame([(prevalence, p1, lift)], "prevalence double, p_at_1 double, lift double")


def weight_grid_search(spark: SparkSession, data_dir: str, step_count: int = 20, fraction: float = 0.01,
                       weights_location: str | None = None) -> DataFrame:
    """Best blend weights on the simplex grid (step 1/step_count) for precision in the top 1 %."""
    scores = read_table(spark, data_dir, DETECTOR_SCORES)
    best = grid_search_weights(scores, KEY, LABEL, step_count=step_count, fraction=fraction)
    loc = weights_location or work_dir(spark, "weights")
    wio.save_weights(spark, loc, {"iso": best["w_iso"], "ae": best["w_ae"], "gmm": best["w_gmm"]})
    return spark.createDataFrame(
        [(best["w_iso"], best["w_ae"], best["w_gmm"], best["precision"], best["candidates"])],
        "w_iso double, w_ae double, w_gmm double, precision double, candidates int",
    )


def metrics_rows(scores: DataFrame, weights: dict[str, float], fraction: float = 0.01) -> list[tuple]:
    """(model, average_precision, precision_at_1pct) for the three detectors and the blend."""
    blended = scores.select(KEY, LABEL, "iso_score", "ae_score", "gmm_score",
                            bl.blend(weights["iso"], weights["ae"], weights["gmm"]).alias("ensemble_score"))
    long = long_scores(blended)
    ap = {r["score_name"]: r["average_precision"]
          for r in ranking.average_precision(long, "score", LABEL, ["score_name"]).collect()}
    hits = {r["group"][0]: r["hits"] / r["k"]
            for r in ranking.hits_at_fractions(long, "score", KEY, LABEL, [fraction], ["score_name"])}
    names = {"iso": "iso_score", "ae": "ae_score", "gmm": "gmm_score", "ensemble": "ensemble_score"}
    return [(m, ap.get(s, 0.0), hits.get(s, 0.0)) for m, s in names.items()]


def metrics_report(spark: SparkSession, data_dir: str, metrics_location: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Per model: average precision and precision at 1 %, the blend using the searched weights.

    The rows are appended to a metrics table keyed by run id, with the weights as run parameters.
    """
    scores = read_table(spark, data_dir, DETECTOR_SCORES)
    best = grid_search_weights(scores, KEY, LABEL)
    w = {"iso": best["w_iso"], "ae": best["w_ae"], "gmm": best["w_gmm"]}
    rows = [(m, ap, p, w["iso"], w["ae"], w["gmm"]) for m, ap, p in metrics_rows(scores, w)]
    out = spark.createDataFrame(rows, "model string, average_precision double, precision_at_1pct double, "
                                      "w_iso double, w_ae double, w_gmm double")
    append_metrics(out, metrics_location or work_dir(spark, "metrics"), run_id)
    return out


def append_metrics(report: DataFrame, location: str, run_id: str | None = None) -> str:
    import uuid
    rid = run_id or uuid.uuid4().hex
    report.withColumn("run_id", F.lit(rid)).write.mode("append").partitionBy("run_id").parquet(location)
    return rid


def scored_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 1, 5 and 10 % and lift of the blend under every weight setting."""
    scores = read_table(spark, data_dir, DETECTOR_SCORES)
    missing = [c for c in scored_io.REQUIRED_SCORED if c not in scores.columns]
    if missing:
        raise ValueError(f"scored table lacks required columns: {', '.join(missing)}")
    return settings_report(scores, read_table(spark, data_dir, WEIGHT_SETTINGS))


def settings_report(scores: DataFrame, settings: DataFrame) -> DataFrame:
    spark = scores.sparkSession
    prevalence = scores.agg(F.avg(F.col(LABEL).cast("double"))).collect()[0][0]
    rows = _effective_settings(settings).collect()
    blends = F.explode(F.array(*[
        F.struct(F.lit(r["setting_id"]).cast("long").alias("setting_id"),
                 bl.blend(r["w_iso"], r["w_ae"], r["w_gmm"]).alias("score"))
        for r in rows
    ])).alias("b")
    long = scores.select(KEY, F.col(LABEL).cast("long").alias(LABEL), blends).select("b.setting_id", "b.score", KEY, LABEL)
    res = ranking.hits_at_fractions(long, "score", KEY, LABEL, [f for _, f in TABLE_CUTS], ["setting_id"])
    table: dict[int, dict[float, float]] = {}
    for r in res:
        table.setdefault(r["group"][0], {})[r["fraction"]] = round(r["hits"] / r["k"], 6)
    out = []
    for sid, p in sorted(table.items()):
        p1, p5, p10 = p[0.01], p[0.05], p[0.10]
        lift = None if not prevalence else p1 / prevalence
        out.append((sid, p1, p5, p10, prevalence, lift))
    return spark.createDataFrame(out, "setting_id bigint, p_at_1 double, p_at_5 double, p_at_10 double, "
                                      "prevalence double, lift double")


# --------------------------------------------------------------------------- equivalent SQL
# DuckDB statements of the same results over the input tables registered as views;
# the tests compare the jobs with them.

_BLENDED_SQL = """
blended AS (
  SELECT txn_id, CAST(is_fraud AS BIGINT) AS is_fraud, iso_score, ae_score, gmm_score,
         ((SELECT w_iso FROM weight_settings WHERE setting_id = 1) * iso_score
          + (SELECT w_ae FROM weight_settings WHERE setting_id = 1) * ae_score)
          + (SELECT w_gmm FROM weight_settings WHERE setting_id = 1) * gmm_score AS ensemble_score
  FROM detector_scores
),
long AS (
  SELECT 'iso_score' AS score_name, iso_score AS score, txn_id, is_fraud FROM blended
  UNION ALL SELECT 'ae_score', ae_score, txn_id, is_fraud FROM blended
  UNION ALL SELECT 'gmm_score', gmm_score, txn_id, is_fraud FROM blended
  UNION ALL SELECT 'ensemble_score', ensemble_score, txn_id, is_fraud FROM blended
),
ranked AS (
  SELECT score_name, is_fraud, ROW_NUMBER() OVER (PARTITION BY score_name ORDER BY score DESC, txn_id) AS r
  FROM long
),
total AS (SELECT COUNT(*) AS n FROM detector_scores)
"""

ENSEMBLE_SCORE_SQL = "WITH " + _BLENDED_SQL + """
SELECT txn_id, is_fraud, ensemble_score FROM blended
"""

PRECISION_AT_K_SQL = "WITH " + _BLENDED_SQL + """,
cut AS (SELECT CAST(GREATEST(1, FLOOR(n * 0.01)) AS BIGINT) AS k FROM total)
SELECT score_name, k, CAST(SUM(is_fraud) AS BIGINT) AS hits, SUM(is_fraud) / k AS precision
FROM ranked, cut WHERE r <= k GROUP BY score_name, k
"""

PRECISION_TABLE_SQL = "WITH " + _BLENDED_SQL + """,
cuts AS (
  SELECT cut_pct, CAST(GREATEST(1, FLOOR(n * f)) AS BIGINT) AS k
  FROM total, (VALUES (1, 0.01::DOUBLE), (5, 0.05::DOUBLE), (10, 0.10::DOUBLE)) AS c(cut_pct, f)
)
SELECT score_name, CAST(cut_pct AS INTEGER) AS cut_pct, k,
       ROUND(SUM(CASE WHEN r <= k THEN is_fraud ELSE 0 END) / k, 6) AS precision
FROM ranked, cuts GROUP BY score_name, cut_pct, k
"""

LIFT_AT_K_SQL = "WITH " + _BLENDED_SQL + """,
p AS (
  SELECT ROUND(SUM(is_fraud) / GREATEST(1, FLOOR(MAX(n) * 0.01)), 6) AS p_at_1
  FROM ranked, total WHERE score_name = 'ensemble_score' AND r <= GREATEST(1, FLOOR(n * 0.01))
),
prev AS (SELECT AVG(CAST(is_fraud AS DOUBLE)) AS prevalence FROM detector_scores)
SELECT prevalence, p_at_1, CASE WHEN prevalence = 0 THEN NULL ELSE p_at_1 / prevalence END AS lift FROM p, prev
"""

AVERAGE_PRECISION_SQL = "WITH " + _BLENDED_SQL + """,
per_value AS (
  SELECT score_name, score, COUNT(*) AS n, SUM(is_fraud) AS tp FROM long GROUP BY score_name, score
),
running AS (
  SELECT score_name, tp,
         SUM(tp) OVER (PARTITION BY score_name ORDER BY score DESC) AS cum_tp,
         SUM(n) OVER (PARTITION BY score_name ORDER BY score DESC) AS cum_n
  FROM per_value
)
SELECT score_name, CASE WHEN SUM(tp) = 0 THEN 0.0 ELSE SUM(tp * cum_tp / cum_n) / SUM(tp) END AS average_precision
FROM running GROUP BY score_name
"""

REWEIGHT_ENSEMBLE_SQL = """
WITH eff AS (
  SELECT setting_id,
         CASE WHEN normalise AND (w_iso + w_ae) + w_gmm <> 0 THEN w_iso / ((w_iso + w_ae) + w_gmm) ELSE w_iso END AS wi,
         CASE WHEN normalise AND (w_iso + w_ae) + w_gmm <> 0 THEN w_ae / ((w_iso + w_ae) + w_gmm) ELSE w_ae END AS wa,
         CASE WHEN normalise AND (w_iso + w_ae) + w_gmm <> 0 THEN w_gmm / ((w_iso + w_ae) + w_gmm) ELSE w_gmm END AS wg
  FROM weight_settings
)
SELECT e.setting_id, d.txn_id, (e.wi * d.iso_score + e.wa * d.ae_score) + e.wg * d.gmm_score AS ensemble_score
FROM detector_scores d JOIN eff e ON TRUE
"""

SCORED_FILE_REPORT_SQL = """
WITH eff AS (
  SELECT setting_id,
         CASE WHEN normalise AND (w_iso + w_ae) + w_gmm <> 0 THEN w_iso / ((w_iso + w_ae) + w_gmm) ELSE w_iso END AS wi,
         CASE WHEN normalise AND (w_iso + w_ae) + w_gmm <> 0 THEN w_ae / ((w_iso + w_ae) + w_gmm) ELSE w_ae END AS wa,
         CASE WHEN normalise AND (w_iso + w_ae) + w_gmm <> 0 THEN w_gmm / ((w_iso + w_ae) + w_gmm) ELSE w_gmm END AS wg
  FROM weight_settings
),
ranked AS (
  SELECT e.setting_id, d.is_fraud,
         ROW_NUMBER() OVER (PARTITION BY e.setting_id
                            ORDER BY (e.wi * d.iso_score + e.wa * d.ae_score) + e.wg * d.gmm_score DESC, d.txn_id) AS r
  FROM detector_scores d JOIN eff e ON TRUE
),
total AS (SELECT COUNT(*) AS n, AVG(CAST(is_fraud AS DOUBLE)) AS prevalence FROM detector_scores),
p AS (
  SELECT setting_id,
         ROUND(SUM(CASE WHEN r <= GREATEST(1, FLOOR(n * 0.01)) THEN is_fraud ELSE 0 END) / GREATEST(1, FLOOR(n * 0.01)), 6) AS p_at_1,
         ROUND(SUM(CASE WHEN r <= GREATEST(1, FLOOR(n * 0.05)) THEN is_fraud ELSE 0 END) / GREATEST(1, FLOOR(n * 0.05)), 6) AS p_at_5,
         ROUND(SUM(CASE WHEN r <= GREATEST(1, FLOOR(n * 0.10)) THEN is_fraud ELSE 0 END) / GREATEST(1, FLOOR(n * 0.10)), 6) AS p_at_10
  FROM ranked, total GROUP BY setting_id, n
)
SELECT setting_id, p_at_1, p_at_5, p_at_10, prevalence,
       CASE WHEN prevalence = 0 THEN NULL ELSE p_at_1 / prevalence END AS lift
FROM p, total
"""

TOP_FRACTION_SQL = "WITH " + _BLENDED_SQL + """,
r AS (SELECT txn_id, is_fraud, ensemble_score,
             ROW_NUMBER() OVER (ORDER BY ensemble_score DESC, txn_id) AS rank FROM blended)
SELECT CAST(rank AS BIGINT) AS rank, txn_id, is_fraud, ensemble_score FROM r, total
WHERE rank <= GREATEST(1, FLOOR(n * 0.01))
"""
