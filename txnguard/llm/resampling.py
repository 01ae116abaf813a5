"""Drawing documents that resemble a target: importance resampling on hashed word n-grams.

Each n-gram falls into a bucket.  A bucket's gain is the logarithm of how much more frequent
it is in the target than in the corpus.  The mean gain of a document's n-grams is its weight,
and seeded Gumbel noise on the weights turns "the highest scores" into a draw without
replacement.

Corpora repeat many lines.  So the corpus is counted by lines: Spark finds the different lines
and their numbers, each line's n-grams are counted once and multiplied by its number, and
n-grams that reach over a line end are added from the texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import ordered_positions
from . import words
from .tables import prepare, stage

BUCKETS = 10_000
MAX_WORDS = 1
SHARE_PERCENT = 10
LEAST_WORDS = 20
SEED = 2024


def _features(split: words.Words, max_words: int, buckets: int, across_lines: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of all runs of 1 to ``max_words`` words, or of those that hold a line end."""
    owner = np.repeat(np.arange(len(split)), np.diff(split.offsets))
    last = split.offsets[1:][owner] if len(owner) else owner
    line_ends = np.cumsum(split.data_bytes() == 0x0A) if across_lines else None
    texts, found = [], []
    for length in range(2 if across_lines else 1, max_words + 1):
        hashed = words.runs(split.hashes, length)
        at = np.flatnonzero(np.arange(len(hashed)) + length <= last[: len(hashed)])
        if across_lines:
            at = at[line_ends[split.starts[at + length - 1]] > line_ends[split.starts[at]]]
        _, first, where = np.unique(hashed[at], return_index=True, return_inverse=True)
        bucket = np.empty(len(first), dtype=np.int64)
        for i, start in enumerate(at[first].tolist()):
            bucket[i] = zlib.crc32(b" ".join(
                split.data[split.starts[j] : split.ends[j]] for j in range(start, start + length))) % buckets
        texts.append(owner[at])
        found.append(bucket[where])
    return (np.concatenate(texts), np.concatenate(found)) if texts else (np.empty(0, np.int64),) * 2


def _bucket_counts(batches: Iterator[pa.RecordBatch], max_words: int, buckets: int,
                   across_lines: bool) -> Iterator[pa.RecordBatch]:
    """Sums over a task of each text's n-grams by bucket, times the number ``n`` of the text."""
    total = np.zeros(buckets, dtype=np.int64)
    for batch in batches:
        number = batch.column(1).to_numpy()
        for first, run in words.slices(batch.column(0)):
            text, bucket = _features(words.split(run, words.NON_ALPHANUMERIC), max_words, buckets, across_lines)
            np.add.at(total, bucket, number[first : first + len(run)][text])
    own = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])


def count_features(texts: DataFrame, text_col: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Number of n-grams of all texts in each bucket, counted by different lines."""
    prepare(texts.sparkSession)
    lines = texts.select(F.explode(F.split(text_col, "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    count = partial(_bucket_counts, max_words=max_words, buckets=buckets)
    found = lines.mapInArrow(partial(count, across_lines=False), "bucket bigint, n bigint")
    if max_words > 1:
        found = found.union(texts.select(text_col, F.lit(1).cast("long").alias("n")).mapInArrow(
            partial(count, across_lines=True), "bucket bigint, n bigint"))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and corpus, with one added to each count."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], dtype=np.int64)


def importance_resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
                        max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words consist of letters and digits, with A-Z in lower case.  The documents with a
    ``rank`` are drawn: of all with at least ``least_words`` words, ``share_percent`` percent
    with the highest scores.  Rank 1 is the highest; equal scores go by id.

    NULL and empty texts have no features and the weight 0.  NULL ids draw the noise of an
    empty id and come first among equals.  Repeated rows are drawn one by one, other columns
    are ignored, and an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        count_features(docs, text_col, max_words, buckets), count_features(target, text_col, max_words, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in words.slices(batch.column(1)):
                split = words.split(run, words.NON_ALPHANUMERIC)
                text, bucket = _features(split, max_words, buckets)
                n = np.bincount(text, minlength=len(run))
                total = np.zeros(len(run), dtype=np.int64)
                np.add.at(total, text, gains.value[bucket])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(run)), pa.array(np.diff(split.offsets)), pa.array(n),
                    pa.array(total // np.maximum(n, 1))], ["id", "n_words", "n_features", "weight"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    weighed = named.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage(weighed.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                  (F.col("n_words") >= least_words).alias("open")), "weights")
    drawn = scored.where("open").count() * share_percent // 100
    ranked = ordered_positions(scored, [F.col("open").desc(), F.col("score").desc(), F.col("id").asc()])
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("open") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
