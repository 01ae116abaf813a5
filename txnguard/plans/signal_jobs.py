"""Further signals on payments: spending speed of cards, fraud rates of levels, drift tests of model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import offset_timestamp
from ..operators.distributions import ks_distances, ks_probability
from ..operators.target_rates import FOLDS, TargetRates
from ..operators.velocity import payment_velocity
from ..session import work_dir
from ..sources.tables import KEY, LABEL, PAYMENTS, TIME, read_table
from .feature_jobs import new_joined, prepare_training

VELOCITY_WINDOWS = {"1h": 3_600, "24h": 86_400, "7d": 604_800}
RATE_COLUMNS = ("card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2", "p_emaildomain", "r_emaildomain")

CARD_VELOCITY_FEATURES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (txn_id) txn_id, card1, txn_dt, CASE WHEN isnan(amount) THEN 0 ELSE amount END AS x FROM payments
)
SELECT txn_id,
  count(*) OVER h AS payments_1h, coalesce(sum(x) OVER h, 0) AS amount_1h,
  count(*) OVER d AS payments_24h, coalesce(sum(x) OVER d, 0) AS amount_24h,
  count(*) OVER w AS payments_7d, coalesce(sum(x) OVER w, 0) AS amount_7d,
  txn_dt - max(txn_dt) OVER (PARTITION BY card1 ORDER BY txn_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_last
FROM p
WINDOW h AS (PARTITION BY card1 ORDER BY txn_dt RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
  d AS (PARTITION BY card1 ORDER BY txn_dt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
  w AS (PARTITION BY card1 ORDER BY txn_dt RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
"""

#: The rate of one column; the text before AS is repeated for each of ``RATE_COLUMNS``.
_RATE_SQL = """
  (SELECT (count(*) FILTER (WHERE o.is_fraud = 1 AND o.{c} IS NOT DISTINCT FROM p.{c}) + 20 * avg(o.is_fraud))
     / (count(*) FILTER (WHERE o.{c} IS NOT DISTINCT FROM p.{c}) + 20)
   FROM payments o WHERE o.txn_id % 5 <> p.txn_id % 5) AS {c}_rate"""
TARGET_ENCODE_SQL = f"SELECT txn_id,{','.join(_RATE_SQL.format(c=c) for c in RATE_COLUMNS)} FROM payments p"


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and amount of a card's payments in the hour, day and week before each payment, and the time since its last."""
    return payment_velocity(read_table(spark, data_dir, PAYMENTS), KEY, "card1", TIME, "amount", VELOCITY_WINDOWS)


def target_encode(spark: SparkSession, data_dir: str, state_location: str | None = None) -> DataFrame:
    """Fraud rate of each payment's card, address and mail domain levels, learnt from the other folds of payments."""
    payments = read_table(spark, data_dir, PAYMENTS)
    fold = F.pmod(F.col(KEY), F.lit(FOLDS))
    rates = TargetRates.fit(payments, list(RATE_COLUMNS), fold, LABEL, state_location or work_dir(spark, "target-rates"))
    return rates.encode_training(payments.select(KEY, *RATE_COLUMNS), fold).select(KEY, *(f"{c}_rate" for c in RATE_COLUMNS))


def ks_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of every model input, for each month of new payments against the training rows."""
    training = prepare_training(spark, data_dir, pca_components=None)
    names = F.array(*[F.lit(c) for c in training.state.features])

    def values(df: DataFrame, *keep) -> DataFrame:
        rows = training.state.transform(df, keep=[TIME], chain="raw")
        return rows.select(*keep, F.inline(F.arrays_zip(names.alias("feature"), F.col("features").alias("value"))).alias("feature", "value"))

    month = F.trunc(offset_timestamp(TIME).cast("date"), "month").alias("month")
    found = ks_distances(values(training.cleaned), values(new_joined(spark, data_dir), month), "month")
    return found.select("month", "feature", F.col("n_reference").alias("n_train"), F.col("n_group").alias("n_new"), "ks",
                        ks_probability(F.col("ks"), F.col("n_reference"), F.col("n_group")).alias("p_value"))
