"""Blend weights stored as a JSON object ``{"iso": .., "ae": .., "gmm": ..}``.

The weights are read by key name, never by position.  Every save writes a new file whose
name sorts by time, and readers take the newest, so saving again takes effect at once and
never leaves a half-written file behind.  A location holding no weights gives the default
blend 0.4 / 0.3 / 0.3.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession

from . import fs

DEFAULT_WEIGHTS = {"iso": 0.4, "ae": 0.3, "gmm": 0.3}
PREFIX = "weights-"


def save_weights(spark: SparkSession, location: str, weights: dict[str, float]) -> str:
    path = f"{location.rstrip('/')}/{PREFIX}{time.time_ns():020d}.json"
    payload = {k: float(weights[k]) for k in ("iso", "ae", "gmm")}
    fs.write_text(spark, path, json.dumps(payload))
    return path


def load_weights(spark: SparkSession, location: str) -> dict[str, float]:
    saved = [name for name in fs.list_files(spark, location) if name.startswith(PREFIX)]
    if not saved:
        return dict(DEFAULT_WEIGHTS)
    raw = json.loads(fs.read_text(spark, f"{location.rstrip('/')}/{saved[-1]}"))
    return {k: float(raw.get(k, DEFAULT_WEIGHTS[k])) for k in ("iso", "ae", "gmm")}
