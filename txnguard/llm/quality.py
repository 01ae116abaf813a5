"""Text quality by a factorisation machine.

A text is a sparse vector: hashed words with their shares, and statistics of its structure
and length.  The model adds a weight for each entry and, through a short vector for each
entry, a weight for each pair of entries.  The sum over all pairs equals half the difference
between the squared sum and the sum of squares, so scoring takes linear time.

The model is fitted on a bounded random sample of the labelled texts and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .tables import prepare, stage

BUCKET_BITS = 14
FACTORS = 8
SAMPLE_ROWS = 8_000
STATISTICS = ("length", "word_length", "symbols", "capitals", "digits", "punctuation", "non_ascii",
              "distinct_words", "repeated_word", "marked_words", "line_length", "constant")
_BYTE_KINDS = {
    "symbols": b"#*$%&|<>{}[]=_^~@+\\", "capitals": bytes(range(65, 91)), "digits": bytes(range(48, 58)),
    "punctuation": b".,;:!?'\"()-/", "non_ascii": bytes(range(128, 256)), "lines": b"\n"}


@dataclass
class Features:
    """Entries of all texts in one list: text, bucket and value, sorted by text."""

    text: np.ndarray
    bucket: np.ndarray
    value: np.ndarray


def features(texts: list[bytes]) -> Features:
    """Word shares in the first buckets, structure statistics in the last ones."""
    split = words.split(texts, words.WHITESPACE)
    counts = np.diff(split.offsets)
    text = np.repeat(np.arange(len(texts)), counts)
    key, n = np.unique((text << BUCKET_BITS) | (split.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                       return_counts=True)
    word_text = key >> BUCKET_BITS
    share = np.sqrt(n / counts[word_text])

    size = np.array([len(t) for t in texts], dtype=np.float64)
    starts = np.concatenate(([0], np.cumsum(size + 1)[:-1])).astype(np.int64)
    raw = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    part = {}
    for name, kind in _BYTE_KINDS.items():
        table = np.zeros(256, dtype=np.int64)
        table[list(kind)] = 1
        part[name] = np.add.reduceat(table[raw], starts) / np.maximum(size, 1)
    some = np.maximum(counts, 1)
    twice = np.append(split.hashes[1:] == split.hashes[:-1], False)
    twice[split.offsets[1:][counts > 0] - 1] = False  # the next word belongs to another text
    last = split.data_bytes()[np.maximum(split.ends - 1, 0)] if len(split.ends) else np.empty(0, np.uint8)
    marked = np.isin(last, np.frombuffer(b"*$%&#!|", dtype=np.uint8))
    statistics = np.stack([
        np.log1p(size) / 12,
        np.minimum(size / some, 50) / 20,
        *(part[k] * 3 for k in ("symbols", "capitals", "digits", "punctuation", "non_ascii")),
        np.bincount(word_text, minlength=len(texts)) / some,
        np.bincount(text, weights=twice, minlength=len(texts)) / some,
        np.bincount(text, weights=marked, minlength=len(texts)) / some,
        np.minimum(part["lines"] * 50, 5) / 5,
        np.ones(len(texts)),
    ], axis=1)
    stat_text = np.repeat(np.arange(len(texts)), len(STATISTICS))
    stat_bucket = np.tile(np.arange(len(STATISTICS)) + (1 << BUCKET_BITS), len(texts))
    order = np.argsort(np.concatenate((word_text, stat_text)), kind="stable")
    return Features(np.concatenate((word_text, stat_text))[order],
                    np.concatenate((key & ((1 << BUCKET_BITS) - 1), stat_bucket))[order],
                    np.concatenate((share, statistics.ravel()))[order])


@dataclass
class FactorisationMachine:
    """``linear`` weights and ``factors`` (entries x FACTORS)."""

    linear: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every text, and the factor sums that gradients need."""
        terms = self.factors[x.bucket] * x.value[:, None]
        sums = np.stack([np.bincount(x.text, weights=terms[:, k], minlength=rows) for k in range(FACTORS)], axis=1)
        squares = np.bincount(x.text, weights=(terms**2).sum(axis=1), minlength=rows)
        linear = np.bincount(x.text, weights=self.linear[x.bucket] * x.value, minlength=rows)
        return linear + ((sums**2).sum(axis=1) - squares) / 2, sums

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(features(texts), len(texts))[0], -30, 30)))


def fit(rows: list[Features], labels: np.ndarray, passes: int = 6, batch: int = 64, rate: float = 0.08,
        decay: float = 1e-4) -> FactorisationMachine:
    """Logistic loss by AdaGrad over small batches; rows hold one text each."""
    random = np.random.Generator(np.random.PCG64(11))
    size = (1 << BUCKET_BITS) + len(STATISTICS)
    model = FactorisationMachine(np.zeros(size), random.normal(0, 0.03, (size, FACTORS)))
    seen_linear, seen_factors = np.full(size, 1e-4), np.full((size, FACTORS), 1e-4)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            x = Features(np.repeat(np.arange(len(own)), [len(rows[i].bucket) for i in own]),
                         np.concatenate([rows[i].bucket for i in own]), np.concatenate([rows[i].value for i in own]))
            margin, sums = model.margins(x, len(own))
            gap = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[own]) / len(own))[x.text] * x.value
            used, where = np.unique(x.bucket, return_inverse=True)
            g = np.bincount(where, weights=gap) + decay * model.linear[used]
            seen_linear[used] += g**2
            model.linear[used] -= rate * g / np.sqrt(seen_linear[used])
            pull = gap[:, None] * (sums[x.text] - model.factors[x.bucket] * x.value[:, None])
            g = np.stack([np.bincount(where, weights=pull[:, k]) for k in range(FACTORS)], axis=1)
            g += decay * model.factors[used]
            seen_factors[used] += g**2
            model.factors[used] -= rate * g / np.sqrt(seen_factors[used])
    return model


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.slices(batch.column(1)):
            x = features(texts)
            offsets = pa.array(np.searchsorted(x.text, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)),
                pa.ListArray.from_arrays(offsets, pa.array(x.bucket.astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(x.value.astype(np.float32)))], ["label", "buckets", "shares"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                      text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn from the texts of ``docs`` that ``labels`` calls 1 (good) or 0 (poor).

    About ``sample_rows`` labels are drawn, so that they fit into every task and the texts need
    no shuffle.  NULL labels are left out.  Without labels every text scores close to 0.5.
    """
    prepare(docs.sparkSession)
    labels = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    drawn = F.broadcast(labels.sample(min(1.0, sample_rows / max(labels.count(), 1)), seed=9))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(drawn, id_col).select("label", "text")
    sample = stage(rows.mapInArrow(
        _vectors, "label int, buckets array<int>, shares array<float>"), "quality-sample").toArrow()
    data = [Features(np.empty(0, np.int64), b.values.to_numpy(), v.values.to_numpy().astype(np.float64))
            for b, v in zip(sample["buckets"], sample["shares"], strict=True)]
    return fit(data, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``score``: the probability, 0 to 1, that a text is good.

    NULL texts are scored like empty ones.  A ``score`` column in ``docs`` is replaced;
    repeated rows and an empty table pass through.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch.column(text_col)):
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.probabilities(texts))],
                                                 [*rows.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
