"""Reports for the people who work through the alerts.

How many frauds a daily alert budget finds, where the blend works and where it misses,
why a payment was flagged, whether higher scores mean more fraud, and how searched blend
weights would have done on later months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.blend import blend
from ..functions.time import offset_timestamp
from ..operators import ranking
from ..operators.search import grid_search_weights
from ..session import work_dir
from ..sources.tables import DETECTOR_SCORES, IDENTITIES, KEY, LABEL, PAYMENTS, TIME, read_table
from ..sources.weights import DEFAULT_WEIGHTS
from .evaluation_jobs import ensemble_score, long_scores
from .feature_jobs import prepare_training

DETECTORS = ("iso_score", "ae_score", "gmm_score")
DAILY_BUDGETS = (10, 100, 1000)
PAYMENT_SEGMENTS = ("product_cd", "card4", "card6", "p_emaildomain")
IDENTITY_SEGMENTS = ("device_type",)
REASONS = 3


def one_row_per_id(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of one row for each transaction id; of differing rows the smallest counts."""
    return rows.groupBy(KEY).agg(F.min(F.struct(*columns)).alias("_row")).select(KEY, "_row.*")


def _with_date(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Scores that have a payment, with its date."""
    dated = one_row_per_id(payments, TIME).select(KEY, F.to_date(offset_timestamp(F.col(TIME))).alias("day"))
    return scores.join(dated, KEY)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fraud in each decile of each detector score; equal scores share a decile."""
    scores = long_scores(read_table(spark, data_dir, DETECTOR_SCORES), DETECTORS)
    ranked = ranking.ordered_positions(scores, [F.col("score").asc()], ["score_name"])
    values = ranked.groupBy("score_name", "score").agg(
        (F.min(ranking.RANK) - 1).alias("lower"), F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("frauds"))
    totals = F.broadcast(scores.groupBy("score_name").agg(F.count(F.lit(1)).alias("total")))
    decile = F.expr("CAST((10 * lower) DIV total + 1 AS INT)")
    return (values.join(totals, "score_name").groupBy("score_name", decile.alias("decile"))
            .agg(F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.sum("n").alias("row_count"), F.sum("frauds").alias("frauds"))
            .withColumn("fraud_share", F.col("frauds") / F.col("row_count")))


def alert_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per day and in all, when a fixed number of alerts is checked each day.

    The filter on the row number lets Spark keep only the best rows of each day before the
    shuffle, so a busy day does not gather in one task.
    """
    rows = _with_date(ensemble_score(spark, data_dir), read_table(spark, data_dir, PAYMENTS))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("ensemble_score").desc(), KEY))
    best = rows.withColumn("place", place).where(F.col("place") <= max(DAILY_BUDGETS))
    budgets = F.explode(F.array(*map(F.lit, DAILY_BUDGETS))).alias("budget")
    found = (best.select("day", LABEL, "place", budgets).where("place <= budget").groupBy("day", "budget")
             .agg(F.count(F.lit(1)).alias("alerts"), F.sum(LABEL).alias("hits")))
    frauds = rows.groupBy("day").agg(F.sum(LABEL).alias("frauds"))
    daily = found.join(frauds, "day").select("day", "budget", "alerts", "hits", "frauds")
    overall = daily.groupBy("budget").agg(*[F.sum(c).alias(c) for c in ("alerts", "hits", "frauds")])
    both = daily.unionByName(overall.withColumn("day", F.lit(None).cast("date")))
    return both.select("*", _ratio("hits", "alerts").alias("precision"), _ratio("hits", "frauds").alias("recall"))


def alert_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, precision and recall by product, card, mail domain and device type."""
    scores = ensemble_score(spark, data_dir)
    alerts, _ = ranking.top_fraction_rows(scores, "ensemble_score", KEY, [0.01])
    nothing = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    counted = scores.select(KEY, one.alias("row_count"), F.col(LABEL).alias("frauds"),
                            nothing.alias("alerts"), nothing.alias("hits"))
    flagged = alerts.select(KEY, nothing.alias("row_count"), nothing.alias("frauds"),
                            one.alias("alerts"), F.col(LABEL).alias("hits"))
    sums = [F.sum(c).alias(c) for c in ("row_count", "frauds", "alerts", "hits")]
    per_id = (counted.unionByName(flagged).groupBy(KEY).agg(*sums)
              .join(one_row_per_id(read_table(spark, data_dir, PAYMENTS), *PAYMENT_SEGMENTS), KEY, "left")
              .join(one_row_per_id(read_table(spark, data_dir, IDENTITIES), *IDENTITY_SEGMENTS), KEY, "left"))
    segments = F.explode(F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).alias("level"))
                                   for c in PAYMENT_SEGMENTS + IDENTITY_SEGMENTS])).alias("s")
    return (per_id.select("*", segments).groupBy("s.segment", "s.level").agg(*sums)
            .select("*", _ratio("hits", "alerts").alias("precision"), _ratio("hits", "frauds").alias("recall")))


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert the features that deviate most from the training average."""
    alerts, _ = ranking.top_fraction_rows(ensemble_score(spark, data_dir), "ensemble_score", KEY, [0.01])
    training = prepare_training(spark, data_dir, pca_components=None)
    state = training.state
    rows = training.cleaned.join(alerts.select(KEY).distinct(), KEY, "left_semi").dropDuplicates([KEY])
    features = state.prepared(rows).select(
        KEY, F.array(*state.raw_feature_columns()).alias("value"), F.array(*state.standardised()).alias("z"))
    each = F.transform("value", lambda v, i: F.struct(
        (-F.round(F.abs(F.get("z", i)), 6)).alias("order"), i.alias("position"), v.alias("value"),
        F.get("z", i).alias("z")))
    names = F.array(*map(F.lit, state.features))
    return (features.select(KEY, F.posexplode(F.slice(F.array_sort(each), 1, REASONS)).alias("at", "r"))
            .select(KEY, (F.col("at") + 1).alias("reason"), F.get(names, F.col("r.position")).alias("feature"),
                    "r.value", "r.z"))


def weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weights searched on all earlier months, against the default blend in the month after.

    Months are few, so the driver goes through them one by one; each search is a Spark job.
    """
    location = work_dir(spark, "monthly-scores")
    scores = read_table(spark, data_dir, DETECTOR_SCORES).select(KEY, LABEL, *DETECTORS)
    (_with_date(scores, read_table(spark, data_dir, PAYMENTS))
     .withColumn("month", F.trunc("day", "month")).drop("day").write.parquet(location))
    rows = spark.read.parquet(location)
    months = [(r["month"], r["prevalence"]) for r in
              rows.groupBy("month").agg(F.avg(LABEL).alias("prevalence")).orderBy("month").collect()]
    default = tuple(DEFAULT_WEIGHTS[k] for k in ("iso", "ae", "gmm"))
    out = []
    for month, prevalence in months[1:]:
        best = grid_search_weights(rows.where(F.col("month") < F.lit(month)), KEY, LABEL)
        weights = (best["w_iso"], best["w_ae"], best["w_gmm"])
        tested = rows.where(F.col("month") == F.lit(month)).select(
            KEY, LABEL, blend(*weights).alias("searched"), blend(*default).alias("default"))
        found = {r["group"][0]: r for r in ranking.hits_at_fractions(
            long_scores(tested, ("searched", "default")), "score", KEY, LABEL, [0.01], ["score_name"])}
        n, k = found["searched"]["n"], found["searched"]["k"]
        out.append((month, n, k, *weights, found["searched"]["hits"] / k, found["default"]["hits"] / k, prevalence))
    return spark.createDataFrame(out, "month date, n bigint, k bigint, w_iso double, w_ae double, w_gmm double, "
                                      "precision double, default_precision double, prevalence double")
