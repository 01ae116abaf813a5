"""Training and scoring with the three detectors, and saving them as tables.

``train_models`` runs the whole training flow on the labelled split:

processed stage -> feature state (saved) -> projected features (forest, mixture)
and scaled features (autoencoder) -> fit the three detectors -> score the
training rows -> metrics per detector -> blend-weight search -> save detectors,
weights and the metrics of the run.

``score_rows`` applies the saved feature state and detectors to new rows and
blends the three scores with the saved weights.  Detector state is written as
Parquet tables plus JSON metadata, so another session or cluster loads it back
and scores identically.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blend import blend
from ..operators.autoencoder import HIDDEN, LATENT, SHARDS, AEParams, AutoencoderModel, fit_autoencoder
from ..operators.iforest import IsolationForestModel, fit_isolation_forest
from ..operators.mixture import DiagonalGMM, fit_diagonal_gmm, kmeans_start
from ..operators.search import grid_search_weights
from ..session import spread
from ..sources import fs, stage
from ..sources import weights as wio
from ..sources.tables import KEY, LABEL
from .features import FeatureState

log = logging.getLogger(__name__)


@dataclass
class DetectorSettings:
    """Detector parameters; the defaults are the production settings."""

    iso_trees: int = 600
    iso_samples: int = 256
    iso_features: float = 0.6
    contamination: float = 0.03
    gmm_components: int = 24
    gmm_reg: float = 1e-6
    gmm_max_iter: int = 100
    gmm_tol: float = 1e-3
    ae_lr: float = 1e-3
    ae_batch: int = 4096
    ae_max_epochs: int = 100
    ae_patience: int = 3
    ae_min_delta: float = 1e-4
    ae_hidden: tuple[int, ...] = HIDDEN
    ae_latent: int = LATENT
    ae_shards: int = SHARDS
    holdout: float = 0.1
    seed: int = 42
    grid_steps: int = 20
    top_fraction: float = 0.01


@dataclass
class Detectors:
    forest: IsolationForestModel
    mixture: DiagonalGMM
    autoencoder: AutoencoderModel
    extra: dict = field(default_factory=dict)

    # ---------------------------------------------------------------- scoring
    def score(self, state: FeatureState, rows: DataFrame, keep: list[str]) -> DataFrame:
        """iso_score, ae_score and gmm_score for each row, from raw (joined) rows."""
        prep = state.prepared(spread(rows))
        z = F.array(*state.standardised())
        scaled = F.array(*state.scaled())
        feats = prep.select(*keep, z.alias("_z"), scaled.alias("_s"))
        feats = state.pca.transform(feats, "_z", "_p").select(*keep, "_p", "_s")
        return feats.select(*keep, *self.score_columns("_p", "_s"))

    def score_columns(self, projected: str, scaled: str) -> list[Column]:
        return [self.forest.score_column(projected).alias("iso_score"),
                self.autoencoder.score_column(scaled).alias("ae_score"),
                self.mixture.score_column(projected).alias("gmm_score")]

    # ---------------------------------------------------------------- persist
    def save(self, spark: SparkSession, location: str) -> None:
        loc = location.rstrip("/")
        spark.createDataFrame(self.forest.node_rows(),
                              "tree int, node int, feature int, threshold double, left int, right int, value double") \
            .write.mode("errorifexists").parquet(f"{loc}/forest")
        spark.createDataFrame(self.mixture.to_rows(),
                              "component int, weight double, mean array<double>, variance array<double>") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{loc}/mixture")
        p = self.autoencoder.params
        arrays = [(i, a.shape[0], a.shape[1] if a.ndim == 2 else 1, a.ravel().astype(np.float64).tolist())
                  for i, a in enumerate(p.trainable() + p.running())]
        spark.createDataFrame(arrays, "slot int, n_rows int, n_cols int, values array<double>") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{loc}/autoencoder")
        meta = {
            "forest": {"max_samples": self.forest.max_samples, "max_depth": self.forest.max_depth,
                       "offset": self.forest.offset},
            "mixture": {"history": self.mixture.history, "converged": self.mixture.converged,
                        "n_iter": self.mixture.n_iter},
            "autoencoder": {"widths": p.widths, "bn_layers": sorted(p.gamma), "history": self.autoencoder.history,
                            "shards": self.autoencoder.shards},
            "extra": self.extra,
        }
        fs.write_text(spark, f"{loc}/detectors.json", json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Detectors":
        loc = location.rstrip("/")
        text = fs.read_text(spark, f"{loc}/detectors.json")
        if text is None:
            raise FileNotFoundError(f"no saved detectors at {loc}")
        meta = json.loads(text)
        for part in ("forest", "mixture", "autoencoder"):
            if not fs.exists(spark, f"{loc}/{part}/_SUCCESS"):
                raise FileNotFoundError(f"saved detectors at {loc} lack {part}")
        fm = meta["forest"]
        forest = IsolationForestModel.from_node_rows(
            [tuple(r) for r in spark.read.parquet(f"{loc}/forest").collect()],
            fm["max_samples"], fm["max_depth"], fm["offset"])
        mm = meta["mixture"]
        mixture = DiagonalGMM.from_rows([tuple(r) for r in spark.read.parquet(f"{loc}/mixture").collect()])
        mixture.history, mixture.converged, mixture.n_iter = mm["history"], mm["converged"], mm["n_iter"]
        am = meta["autoencoder"]
        template = AEParams.init(am["widths"][0], 0, hidden=tuple(am["widths"][1:(len(am["widths"]) - 1) // 2]),
                                 latent=am["widths"][(len(am["widths"]) - 1) // 2])
        slots = sorted(spark.read.parquet(f"{loc}/autoencoder").collect(), key=lambda r: r["slot"])
        flat = np.concatenate([np.asarray(r["values"], dtype=np.float64) for r in slots])
        params = template.load_flat(flat)
        return cls(forest, mixture, AutoencoderModel(params, am["history"], am["shards"]), meta.get("extra", {}))


@dataclass
class TrainResult:
    detectors: Detectors
    state: FeatureState
    weights: dict[str, float]
    metrics: list[tuple]
    training_scores: DataFrame
    root: str


def training_inputs(state: FeatureState, cleaned: DataFrame) -> DataFrame:
    """(txn_id, is_fraud, pca, scaled) for every processed training row."""
    prep = state.prepared(spread(cleaned))
    z = F.array(*state.standardised())
    s = F.array(*state.scaled())
    feats = prep.select(KEY, F.col(LABEL).cast("long").alias(LABEL), z.alias("_z"), s.alias("scaled"))
    return state.pca.transform(feats, "_z", "pca").select(KEY, LABEL, "pca", "scaled")


def fit_forest(inputs: DataFrame, cfg: DetectorSettings) -> IsolationForestModel:
    return fit_isolation_forest(inputs, "pca", KEY, n_trees=cfg.iso_trees, max_samples=cfg.iso_samples,
                                max_features=cfg.iso_features, contamination=cfg.contamination, seed=cfg.seed)


def fit_mixture(inputs: DataFrame, cfg: DetectorSettings) -> DiagonalGMM:
    return fit_diagonal_gmm(inputs, "pca", k=cfg.gmm_components, seed=cfg.seed, reg=cfg.gmm_reg,
                            max_iter=cfg.gmm_max_iter, tol=cfg.gmm_tol)


def mixture_start(inputs: DataFrame, cfg: DetectorSettings) -> tuple[DiagonalGMM, DataFrame]:
    return kmeans_start(inputs.select("pca"), "pca", cfg.gmm_components, cfg.seed, cfg.gmm_reg)


def fit_ae(inputs: DataFrame, cfg: DetectorSettings) -> AutoencoderModel:
    from .feature_jobs import holdout_flags
    flagged = holdout_flags(inputs.select(KEY, "scaled"), KEY, cfg.holdout, cfg.seed)
    return fit_autoencoder(flagged, "scaled", "is_validation", KEY, seed=cfg.seed, lr=cfg.ae_lr,
                           batch=cfg.ae_batch, max_epochs=cfg.ae_max_epochs, patience=cfg.ae_patience,
                           min_delta=cfg.ae_min_delta, shards=cfg.ae_shards, hidden=cfg.ae_hidden, latent=cfg.ae_latent)


def train_models(spark: SparkSession, cleaned: DataFrame, state: FeatureState, root: str,
                 cfg: DetectorSettings | None = None, metrics_location: str | None = None) -> TrainResult:
    from .evaluation_jobs import append_metrics, metrics_rows
    cfg = cfg or DetectorSettings()
    inputs = training_inputs(state, cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = fit_forest(inputs, cfg)
        mixture = fit_mixture(inputs, cfg)
        auto = fit_ae(inputs, cfg)
        det = Detectors(forest, mixture, auto)
        scores = inputs.select(
            KEY, LABEL,
            forest.score_column("pca").alias("iso_score"),
            auto.score_column("scaled").alias("ae_score"),
            mixture.score_column("pca").alias("gmm_score"),
        )
        scored_loc = f"{root}/training_scores"
        scores.write.mode("errorifexists").parquet(scored_loc)
        scores = spark.read.parquet(scored_loc)
        best = grid_search_weights(scores, KEY, LABEL, step_count=cfg.grid_steps, fraction=cfg.top_fraction)
        weights = {"iso": best["w_iso"], "ae": best["w_ae"], "gmm": best["w_gmm"]}
        metrics = metrics_rows(scores, weights, cfg.top_fraction)
        det.save(spark, f"{root}/detectors")
        wio.save_weights(spark, f"{root}/detectors", weights)
        report = spark.createDataFrame(
            [(m, ap, p, weights["iso"], weights["ae"], weights["gmm"]) for m, ap, p in metrics],
            "model string, average_precision double, precision_at_1pct double, w_iso double, w_ae double, "
            "w_gmm double")
        append_metrics(report, metrics_location or f"{root}/metrics", uuid.uuid4().hex)
        return TrainResult(det, state, weights, metrics, scores, root)
    finally:
        inputs.unpersist()


def load_model(spark: SparkSession, root: str) -> tuple[FeatureState, Detectors, dict[str, float]]:
    """Feature state, detectors and blend weights of the newest complete training under ``root``."""
    version = stage.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete model at {root}")
    return (FeatureState.load(spark, f"{version}/features"), Detectors.load(spark, f"{version}/detectors"),
            wio.load_weights(spark, f"{version}/detectors"))


def score_rows(state: FeatureState, detectors: Detectors, weights: dict[str, float], rows: DataFrame,
               keep: list[str]) -> DataFrame:
    scored = detectors.score(state, rows, keep)
    return scored.select("*", blend(weights["iso"], weights["ae"], weights["gmm"]).alias("ensemble_score"))
