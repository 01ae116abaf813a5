"""Rules for text quality: counts of structure, and perplexity under an n-gram model.

The model is a modified Kneser-Ney model of character 4-grams.  Every script has an alphabet
of up to 64 kinds, so each letter of Cyrillic, Greek or Arabic has its own; scripts with more
characters share kinds.  Spark counts the n-grams of all texts.  They become sorted arrays of
packed n-grams with their probabilities, which every task searches.  A text is rejected if its perplexity lies far
outside the usual band of its language, on either side: garbled text lies above the band,
and text that repeats itself lies below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .tables import prepare, small, stage

ORDER = 4
BITS = 6
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BAND_WIDTH = 4.0
#: Quartile range that a language has at least, so that a handful of alike texts set no narrow band.
LEAST_SPREAD = 0.01
#: Means over few words vary more: the band is wider by the square root of 1 + SHORT_WORDS / words.
SHORT_WORDS = 200
BROADCAST_LANGUAGES = 100_000
SYMBOLS = b"#*$%&|<>"
_EDGE = 0


#: Code points from here on (ideographs, syllables and signs of many kinds) count as one script.
_MANY_CHARACTERS = 0x2E80
_LOW = np.uint32((1 << BITS * ORDER) - 1)


def _kinds() -> np.ndarray:
    """Kind of every byte of an ASCII character: letters, blanks, digits, single marks."""
    kinds = np.full(128, 1, dtype=np.uint32)
    kinds[0] = _EDGE
    kinds[list(words.WHITESPACE)] = 2
    kinds[48:58] = 3
    for i in range(26):
        kinds[65 + i] = kinds[97 + i] = 4 + i
    for i, mark in enumerate(b".,;:!?'\"-()#*$%&|"):
        kinds[mark] = 30 + i
    return kinds


_KINDS = _kinds()


def _characters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Kind and script of every character in UTF-8 text; blanks and marks have the script before them.

    Latin, with its accented letters, is script 0.  Others are numbered by blocks of 256 code points.
    """
    points = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    ascii_ = points < 128
    kinds = _KINDS[np.where(ascii_, points, 0)]
    if ascii_.all():
        return kinds, np.zeros(len(points), dtype=np.uint32)
    accented = ~ascii_ & (points < 0x250)
    kinds[accented] = 47 + points[accented] % 17
    other = points >= 0x250
    marks = (points >= 0x2000) & (points < 0x2C00)
    kinds[other] = np.where(marks[other], 1, 1 + points[other] % 63)
    other &= ~marks
    script = np.where(other, np.minimum(points, _MANY_CHARACTERS) >> np.uint32(8), 0).astype(np.uint32)
    letter = other | accented | (ascii_ & (kinds >= 4) & (kinds < 30)) | (points == 0)
    latest = np.maximum.accumulate(np.where(letter, np.arange(len(points)), 0))
    return kinds, script[latest]


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed 4-gram that ends at each character, whether it counts, and the start of every text.

    The upper eight bits hold the script of the last character.
    """
    edge = bytes(ORDER - 1)
    kinds, script = _characters(edge + edge.join(texts) + edge)
    code = kinds[ORDER - 1 :] | script[ORDER - 1 :] << np.uint32(BITS * ORDER)
    for back in range(1, ORDER):
        code |= kinds[ORDER - 1 - back : -back] << np.uint32(BITS * back)
    lengths = [len(t) if t.isascii() else len(t.decode("utf-8", "replace")) for t in texts]
    starts = np.concatenate(([0], np.cumsum([n + ORDER - 1 for n in lengths])[:-1]))
    return code, kinds[ORDER - 1 :] != _EDGE, starts


def _last(code: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` symbols of packed 4-grams, with their script."""
    return code & np.uint32((1 << BITS * order) - 1) | code & ~_LOW


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BITS * ORDER, dtype=np.int64)
    for batch in batches:
        for _, texts in words.slices(batch.column(0)):
            code, counts, _ = _codes(texts)
            found, n = np.unique(code[counts], return_counts=True)
            latin = np.searchsorted(found, _LOW, side="right")
            total[found[:latin]] += n[:latin]
            if latin < len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found[latin:].astype(np.int64)), pa.array(n[latin:])], ["gram", "n"])
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])


@dataclass
class NgramModel:
    """For every order, sorted n-grams with their log-probability, and contexts with their back-off."""

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]

    def log_probabilities(self, code: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last symbol of each packed 4-gram."""
        result = np.zeros(len(code))
        open_ = np.arange(len(code))
        for order in range(ORDER, 0, -1):
            own = _last(code[open_], order)
            at = np.minimum(np.searchsorted(self.grams[order - 1], own), len(self.grams[order - 1]) - 1)
            known = self.grams[order - 1][at] == own
            result[open_[known]] += self.logs[order - 1][at[known]]
            open_, own = open_[~known], own[~known]
            if not len(open_):
                return result
            context = own >> np.uint32(BITS)
            at = np.minimum(np.searchsorted(self.contexts[order - 1], context), len(self.contexts[order - 1]) - 1)
            known = self.contexts[order - 1][at] == context
            result[open_[known]] += self.backoffs[order - 1][at[known]]
        result[open_] -= BITS * np.log(2)
        return result


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Modified Kneser-Ney estimates from the counts of distinct, sorted 4-grams.

    Lower orders count the distinct symbols before an n-gram instead of its occurrences.
    """
    levels = {ORDER: (grams.astype(np.uint32), counts.astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):
        shorter = _last(levels[order + 1][0], order)
        found, n = np.unique(shorter, return_counts=True)
        levels[order] = (found, n.astype(np.float64))
    model = NgramModel([], [], [], [])
    for order in range(1, ORDER + 1):
        gram, n = levels[order]
        of = [max(float((n == k).sum()), 1.0) for k in (1, 2, 3, 4)]
        y = of[0] / (of[0] + 2 * of[1])
        off = np.clip([k + 1 - (k + 2) * y * of[k + 1] / of[k] for k in range(3)], 0.1, [0.9, 1.8, 2.7])
        discount = off[np.minimum(n, 3).astype(np.int64) - 1]
        context, where = np.unique(gram >> np.uint32(BITS), return_inverse=True)
        total = np.bincount(where, weights=n)
        left = np.bincount(where, weights=discount) / total
        if order == 1:
            lower = np.full(len(gram), 2.0**-BITS)
        else:
            short = _last(gram, order - 1)
            lower = np.exp(model.logs[-1][np.searchsorted(model.grams[-1], short)])
        model.grams.append(gram)
        model.logs.append(np.log((n - discount) / total[where] + left[where] * lower))
        model.contexts.append(context)
        model.backoffs.append(np.log(left))
    return model


def fit_ngram_model(docs: DataFrame, text_col: str = "text") -> NgramModel | None:
    """Count the 4-grams of all texts and estimate the model; None if there is no text."""
    prepare(docs.sparkSession)
    # at most 2**24 different n-grams for each script, whatever the number of texts
    rows = docs.select(text_col).mapInArrow(_count, "gram bigint, n bigint").groupBy("gram").agg(
        F.sum("n").alias("n")).toArrow().sort_by("gram")
    return kneser_ney(rows["gram"].to_numpy(), rows["n"].to_numpy()) if len(rows) else None


def structure_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines and repeated words."""
    split = words.split(texts, words.WHITESPACE, lower=False)
    raw = np.frombuffer(split.data, dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])[:-1]))
    counted = np.ones(256, dtype=np.int64)
    counted[128:192] = 0
    counted[list(words.WHITESPACE)] = 0
    symbol = np.zeros(256, dtype=np.int64)
    symbol[list(SYMBOLS)] = 1
    lines = []
    for text in texts:
        full = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(full) - len(set(full)))
    counts = np.diff(split.offsets)
    text_of = np.repeat(np.arange(len(texts)), counts)
    windows = words.runs(split.hashes, WINDOW)
    within = np.flatnonzero(text_of[: len(windows)] == text_of[WINDOW - 1 :])
    own = windows[within] ^ words.mix(text_of[within].astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = within[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(own) else within
    edges = np.zeros(len(split.hashes) + 1, dtype=np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    covered = np.cumsum(edges)[:-1] > 0
    return {"n_words": counts, "word_chars": np.add.reduceat(counted[raw], starts),
            "n_symbols": np.add.reduceat(symbol[raw], starts), "n_dup_lines": np.array(lines, dtype=np.int64),
            "n_repeat_words": np.bincount(text_of[covered], minlength=len(texts))}


def apply_quality_rules(docs: DataFrame, model: NgramModel | None, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang", band_width: float = BAND_WIDTH) -> DataFrame:
    """One row per document with its counts, ``log_perplexity``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, and those in which more than 30 % of
    the words stand in 8-word windows that occur again.  Of the rest, ``kept`` excludes texts
    whose log-perplexity per character lies more than ``band_width`` quartile ranges below
    the first or above the third quartile of their language.

    Rows with a NULL language are a language of their own.  NULL texts have no words and
    fail.  Repeated rows give repeated results, and other columns are ignored.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch.column("text")):
                code, counts, starts = _codes(texts)
                logs = np.zeros(len(code))
                if shared.value is not None:
                    logs[counts] = shared.value.log_probabilities(code[counts])
                symbols = np.add.reduceat(counts.astype(np.int64), starts)
                mean = -np.add.reduceat(logs, starts) / np.maximum(symbols, 1)
                found = structure_counts(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(texts)), batch.column("lang").slice(first, len(texts)),
                    *(pa.array(found[n]) for n in names), pa.array(mean)], ["id", "lang", *names, "log_perplexity"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = stage(rows.mapInArrow(
        measure, f"id {kind}, lang string, {', '.join(n + ' bigint' for n in names)}, log_perplexity double"
    ).withColumn("base_failed", failed), "measures")
    quartiles = measured.where("NOT base_failed").groupBy("lang").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    bands = quartiles.select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    reach = band_width * F.greatest(F.col("high") - F.col("low"), F.lit(LEAST_SPREAD)) * F.sqrt(
        1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low") - reach, F.col("high") + reach), F.lit(False))
    return measured.join(small(stage(bands, "bands"), BROADCAST_LANGUAGES), "lang", "left").select(
        F.col("id").alias(id_col), *names, "log_perplexity", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"))
