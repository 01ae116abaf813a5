"""Language identification by sparse multinomial logistic regression.

Features are the TF-IDF weights of a text's letter n-grams, hashed into buckets.  Document
frequencies come from all labelled training texts.  The weights are fitted on a bounded
sample with FTRL-Proximal, whose L1 part leaves most weights at 0 and whose L2 part keeps
the others small.  A temperature, chosen on a part of the sample kept out of the fit, turns
the scores into calibrated probabilities.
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

UNDETERMINED = "und"
BUCKETS = 1 << 16
SAMPLE_ROWS = 4_000
_PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.bool_, 0x110000))
    return _letters[0]


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the letter 2- and 3-grams of texts, text offsets, and whether each has letters.

    Everything but letters counts as a blank.  Row 0 holds 2-grams and row 1 holds 3-grams.
    """
    lowered = [t.decode("utf-8", "replace").lower() + "  " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _is_letter()[codes]
    codes = np.where(letters, codes + np.uint32(1), np.uint32(0))
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in lowered])))
    second, third = np.append(codes[1:], np.uint32(0)), np.append(codes[2:], np.zeros(2, np.uint32))[: len(codes)]
    for after in (second, third):  # blanks follow a text, not the next one
        after[offsets[1:] - 1] = 0
    third[offsets[1:] - 2] = 0
    pair = codes * _PLACES[0] + second * _PLACES[1]
    triple = pair + third * _PLACES[2]
    grams = np.stack([pair, triple + np.uint32(0x27D4EB2F)])
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    some = np.add.reduceat(letters, offsets[:-1]) > 0 if len(texts) else np.empty(0, np.bool_)
    return grams >> np.uint32(16), offsets, some


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, count = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for _, texts in words.slices(batch.column(0)):
            grams, offsets, _ = ngrams(texts)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                seen = np.zeros(BUCKETS, dtype=np.bool_)
                seen[grams[:, a:b]] = True
                total += seen
            count += len(texts)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, BUCKETS)), pa.array(np.append(total[used], count))],
                                     ["bucket", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.slices(batch.column(1)):
            grams, offsets, _ = ngrams(texts)
            buckets, shares = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                bucket, count = np.unique(grams[:, a:b], return_counts=True)
                buckets.append(bucket.astype(np.int32))
                shares.append((count / (2 * (b - a))).astype(np.float32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)), pa.array(buckets, pa.list_(pa.int32())),
                pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, alpha: float = 0.5,
             beta: float = 0.1, l1: float = 0.002, l2: float = 0.001) -> np.ndarray:
    """Weights (buckets x classes) by FTRL-Proximal; rows hold (buckets, values, class)."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value, label = rows[i]
            w = weights(at)
            gap = softmax(value @ w)
            gap[label] -= 1
            gradient = value[:, None] * gap
            n_next = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(n_next) - np.sqrt(n[at])) / alpha * w
            n[at] = n_next
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Names of the languages, and the n-gram weights with IDF and temperature in them."""

    names: list[str]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its probability."""
        grams, offsets, some = ngrams(texts)
        if not self.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = np.empty((len(texts), len(self.names)))
        for k in range(len(self.names)):
            column = self.weights[:, k]
            scores[:, k] = np.add.reduceat(column[grams[0]] + column[grams[1]], offsets[:-1])
        likely = softmax(scores / (2 * np.diff(offsets))[:, None])
        best = likely.argmax(axis=1)
        return ([self.names[k] if s else UNDETERMINED for k, s in zip(best, some, strict=True)],
                np.where(some, likely.max(axis=1), 0.0))


def fit_language_model(labelled: DataFrame, label_col: str = "lang", text_col: str = "text",
                       sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn the languages named in ``labelled``; rows with a NULL language are left out.

    About ``sample_rows`` texts, as many for each language if there are enough, fit the
    weights.  Document frequencies count every text.  Without rows, the model knows nothing
    and calls every text undetermined.
    """
    prepare(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    names = sorted(counts)
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    frequency = np.zeros(BUCKETS + 1)
    for r in rows.select("text").mapInArrow(_frequencies, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        frequency[r[0]] = r[1]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    shares = {k: min(1.0, sample_rows / len(names) / n) for k, n in counts.items()}
    sample = stage(rows.sampleBy("label", shares, seed=5).mapInArrow(
        _features, "label string, buckets array<int>, shares array<float>"), "language-sample").toArrow()
    scale = 1_000 ** 0.5
    data = [(at, np.asarray(tf) * idf[at] * scale, names.index(label)) for label, at, tf in (
        (r["label"].as_py(), r["buckets"].values.to_numpy(), r["shares"].values.to_numpy())
        for r in (dict(zip(sample.column_names, row, strict=True)) for row in zip(*sample.columns, strict=True)))]
    kept = [x for i, x in enumerate(data) if i % 5] or data
    weights = fit_ftrl(kept, len(names))
    held = data[::5]
    scores, labels = np.array([v @ weights[at] for at, v, _ in held]), np.array([y for _, _, y in held])
    heats = 2.0 ** np.arange(-4, 4.25, 0.25)
    loss = [-np.log(softmax(scores / t)[np.arange(len(held)), labels] + 1e-12).mean() for t in heats]
    return LanguageModel(names, (weights * (idf * scale / heats[int(np.argmin(loss))])[:, None]).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``score``, the probability of that language.

    Texts that are NULL or hold no letter are ``und`` with score 0.  Columns named like the
    new ones are replaced; repeated rows and an empty table pass through.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch.column(text_col)):
                names, scores = shared.value.predict(texts)
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 [*rows.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)
