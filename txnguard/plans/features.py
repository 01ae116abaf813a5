"""Training feature state: fit on cleaned labelled rows, apply to any later rows.

Fitting (all Spark jobs; only model-sized state reaches the driver):

1. calendar and cyclic hour features from ``txn_dt`` after the last column;
2. rare-level grouping per string column (share strictly above the threshold);
3. frequency encoding of the grouped levels (share of all rows), ``<col>_freq``;
4. one pass for mean, population deviation, min, max and products of all features;
   the autoencoder chain standardises and then maps the standardised training
   range onto [0, 1]; the forest / mixture chain standardises and projects on the
   top principal components.

The state is saved as Parquet tables plus a JSON metadata file, so a new session
(or another cluster) reproduces exactly the same features.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time as tf
from ..operators import cleaning
from ..operators.encoders import FrequencyEncoder, RareLevelGrouper, fit_grouping_and_frequencies
from ..operators.scaling import Moments, PCAModel, ScalerStats, minmax_of_standardised
from ..session import compile_wide_rows
from ..sources import fs
from ..sources.tables import KEY, LABEL, TIME
from .stages import CleanState

STATE_TABLES = ("narrowing", "fill_values", "kept_levels", "level_frequencies", "scaler", "pca")
METADATA = "metadata.json"


@dataclass
class FeatureState:
    key: str
    label: str
    time_col: str
    epoch: _dt.datetime
    threshold: float
    categorical: list[str]
    features: list[str]                 # ordered feature names
    casts: dict[str, str]               # training narrowing, column -> type
    fill_values: dict[str, float | None]
    fill_types: dict[str, str]
    grouper: RareLevelGrouper
    encoder: FrequencyEncoder
    scaler: ScalerStats
    pca: PCAModel | None = None
    extra: dict = field(default_factory=dict)

    # ------------------------------------------------------------------ apply
    def prepared(self, df: DataFrame) -> DataFrame:
        """Rows with narrowed, gap-filled, grouped and encoded columns (before scaling)."""
        needed = [c for c in self.features if not c.endswith("_freq") and c not in tf.TIME_FEATURES]
        absent = [c for c in needed + self.categorical + [self.time_col] if c not in df.columns]
        if absent:
            raise ValueError(f"input lacks training feature columns: {absent}")
        compile_wide_rows(df.sparkSession)
        exprs = []
        for f in df.schema.fields:
            c = f.name
            if c in self.fill_values:
                t = self.fill_types.get(c, "double")
                x = F.col(c)
                cast = self.casts.get(c)
                if cast == "float" or t == "float":
                    x = x.cast("float")
                x = x.cast("double")
                x = F.nanvl(x, F.lit(None).cast("double"))
                v = self.fill_values[c]
                if v is None:
                    fill = F.lit(None).cast("double")
                elif t == "float":
                    fill = F.lit(float(v)).cast("float").cast("double")
                else:
                    fill = F.lit(float(v))
                exprs.append(F.coalesce(x, fill).alias(c))
            elif c in self.categorical:
                exprs.append(F.coalesce(F.col(c), F.lit(cleaning.MISSING_TOKEN)).alias(c))
            else:
                exprs.append(F.col(c))
        filled = df.select(*exprs)
        timed = filled.select("*", *tf.time_feature_columns(F.col(self.time_col), self.epoch))
        grouped = timed.select(*[
            self.grouper.column(c).alias(c) if c in self.categorical else F.col(c) for c in timed.columns
        ])
        return self.encoder.transform(grouped)

    def raw_feature_columns(self) -> list[Column]:
        return [F.col(c).cast("double") for c in self.features]

    def standardised(self) -> list[Column]:
        return self.scaler.standardised(self.raw_feature_columns())

    def scaled(self) -> list[Column]:
        """Standardise, then map by the standardised training range (the autoencoder input)."""
        return minmax_of_standardised(self.scaler, self.standardised())

    def transform(self, df: DataFrame, keep: list[str] | None = None, chain: str = "scaled") -> DataFrame:
        """Rows of ``keep`` columns plus ``features`` (array<double>)."""
        keep = keep if keep is not None else [self.key]
        prep = self.prepared(df)
        if chain == "scaled":
            cols = self.scaled()
        elif chain == "standardised":
            cols = self.standardised()
        elif chain == "raw":
            cols = self.raw_feature_columns()
        else:
            raise ValueError(chain)
        return prep.select(*keep, F.array(*cols).alias("features"))

    def projected(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The forest / mixture input: standardised features projected on the PCA components."""
        if self.pca is None:
            raise RuntimeError("feature state has no principal components")
        z = self.transform(df, keep, chain="standardised")
        keep = keep if keep is not None else [self.key]
        return self.pca.transform(z, "features", "pca").select(*keep, "pca")

    # ---------------------------------------------------------------- persist
    def save(self, spark: SparkSession, location: str) -> None:
        loc = location.rstrip("/")
        tables = {
            "narrowing": (list(self.casts.items()), "column_name string, new_type string"),
            "fill_values": ([(c, self.fill_types.get(c, "double"), None if v is None else float(v))
                             for c, v in self.fill_values.items()],
                            "column_name string, type string, value double"),
            "kept_levels": ([(c, lvl) for c, lv in self.grouper.kept.items() for lvl in lv],
                            "column_name string, level string"),
            "level_frequencies": ([(c, lvl, float(f)) for c, m in self.encoder.freqs.items() for lvl, f in m.items()],
                                  "column_name string, level string, frequency double"),
            "scaler": ([(c, i, self.scaler.mean[i], self.scaler.sd[i], self.scaler.min[i], self.scaler.max[i])
                        for i, c in enumerate(self.scaler.columns)],
                       "column_name string, position int, mean double, sd_pop double, min_value double, "
                       "max_value double"),
            "pca": ([] if self.pca is None else
                    [(int(k), c, float(self.pca.components[k, j]), float(self.pca.variances[k]), float(self.pca.mean[j]))
                     for k in range(self.pca.k) for j, c in enumerate(self.pca.columns)],
                    "component int, column_name string, loading double, variance double, mean double"),
        }
        for name, (rows, ddl) in tables.items():
            spark.createDataFrame(rows, ddl).coalesce(1).write.mode("errorifexists").parquet(f"{loc}/{name}")
        meta = {
            "key": self.key, "label": self.label, "time_col": self.time_col,
            "epoch": self.epoch.isoformat(), "threshold": self.threshold,
            "categorical": self.categorical, "features": self.features,
            "scaler_count": self.scaler.count, "has_pca": self.pca is not None,
            "extra": self.extra,
        }
        fs.write_text(spark, f"{loc}/{METADATA}", json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FeatureState":
        loc = location.rstrip("/")
        text = fs.read_text(spark, f"{loc}/{METADATA}")
        if text is None:
            raise FileNotFoundError(f"feature state metadata missing at {loc}")
        meta = json.loads(text)
        for name in STATE_TABLES:
            if not fs.exists(spark, f"{loc}/{name}/_SUCCESS"):
                raise FileNotFoundError(f"feature state table {name!r} missing at {loc}")

        def read(name: str) -> list:
            return spark.read.parquet(f"{loc}/{name}").collect()

        casts = {r["column_name"]: r["new_type"] for r in read("narrowing")}
        fills = read("fill_values")
        kept: dict[str, list[str]] = {c: [] for c in meta["categorical"]}
        for r in read("kept_levels"):
            kept.setdefault(r["column_name"], []).append(r["level"])
        freqs: dict[str, dict[str, float]] = {c: {} for c in meta["categorical"]}
        for r in read("level_frequencies"):
            freqs.setdefault(r["column_name"], {})[r["level"]] = r["frequency"]
        srows = sorted(read("scaler"), key=lambda r: r["position"])
        scaler = ScalerStats(
            columns=[r["column_name"] for r in srows], mean=[r["mean"] for r in srows],
            sd=[r["sd_pop"] for r in srows], min=[r["min_value"] for r in srows],
            max=[r["max_value"] for r in srows], count=int(meta["scaler_count"]),
        )
        pca = None
        if meta["has_pca"]:
            prow = read("pca")
            k = max(r["component"] for r in prow) + 1
            cols = scaler.columns
            pos = {c: j for j, c in enumerate(cols)}
            comps = np.zeros((k, len(cols)))
            var = np.zeros(k)
            mean = np.zeros(len(cols))
            for r in prow:
                comps[r["component"], pos[r["column_name"]]] = r["loading"]
                var[r["component"]] = r["variance"]
                mean[pos[r["column_name"]]] = r["mean"]
            pca = PCAModel(columns=cols, components=comps, variances=var, mean=mean)
        return cls(
            key=meta["key"], label=meta["label"], time_col=meta["time_col"],
            epoch=_dt.datetime.fromisoformat(meta["epoch"]), threshold=meta["threshold"],
            categorical=meta["categorical"], features=meta["features"], casts=casts,
            fill_values={r["column_name"]: r["value"] for r in fills},
            fill_types={r["column_name"]: r["type"] for r in fills},
            grouper=RareLevelGrouper({c: sorted(v) for c, v in kept.items()}, meta["threshold"]),
            encoder=FrequencyEncoder(freqs), scaler=scaler, pca=pca, extra=meta.get("extra", {}),
        )


def fit_features(
    cleaned: DataFrame,
    clean_state: CleanState,
    key: str = KEY,
    label: str | None = LABEL,
    time_col: str = TIME,
    epoch: _dt.datetime = tf.DEFAULT_EPOCH,
    threshold: float = 0.01,
    pca_components: int | None = 64,
    exclude: tuple[str, ...] = (),
) -> FeatureState:
    """Fit the whole feature state on processed-stage rows.

    The key and the label are never features: a label inside the features would
    leak into every detector score.
    """
    timed = cleaned.select("*", *tf.time_feature_columns(F.col(time_col), epoch))
    categorical = cleaning.categorical_columns(cleaned)
    grouper, encoder = fit_grouping_and_frequencies(timed, categorical, threshold)
    grouped = grouper.transform(timed)
    drop = {key, *(x for x in (label,) if x)} | set(exclude)
    # a column without any value in training stays NULL after cleaning and cannot be a feature
    empty = {c for c, v in clean_state.fills.values.items() if v is None}
    numeric = [c for c in cleaning.numeric_columns(timed) if c not in drop and c not in empty]
    features = numeric + encoder.output_columns()
    encoded = encoder.transform(grouped)
    moments = Moments.fit(encoded, features)
    scaler = moments.scaler(features)
    state = FeatureState(
        key=key, label=label or "", time_col=time_col, epoch=epoch, threshold=threshold,
        categorical=categorical, features=features, casts={c: t for c, t in clean_state.narrowing.casts.items() if c != key},
        fill_values=dict(clean_state.fills.values), fill_types=dict(clean_state.fills.types),
        grouper=grouper, encoder=encoder, scaler=scaler,
    )
    if pca_components:
        state.pca = moments.components(scaler, min(pca_components, len(features), scaler.count))
    return state
