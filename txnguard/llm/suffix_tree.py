"""Scoring texts with probabilistic suffix trees over words, and over the letters of words.

The word tree's states are the last one or two words before the next one, across line ends and
up to the marks between texts.  A context becomes a state if it is frequent, if its shorter suffix
is a state, and if what follows it diverges from what the suffix predicts by more than chance.
Each state's distribution is smoothed with that of its suffix, down to the frequencies of single
words.  A word's probability comes from the longest state that ends where it stands.

The second tree works on bytes from the start of a word.  It gives every spelling a
probability, which smooths the word frequencies.  So an ordinary new word costs less than a
garbled one, and the probabilities of all words add up to one.

The counts come from a table of all different training words, which also serves a unigram
baseline.  Its most frequent words are sent to every task; they are the symbols of the word tree.
The counts of the other words are joined in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .tables import prepare, stage

DEPTH = 5
LEAST_SHARE = 2e-6
DIVERGENCE = 12.0
HEAD_WORDS = 500_000
#: Words in a context at most, and how often a context and each word that it predicts must occur.
CONTEXT_WORDS = 2
LEAST_COUNT = 100
_ID_BITS = 20
#: Bytes that no word contains stand for its start and end.
_START, _END = 0x20, 0x0A


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the different words of a task, in parts of bounded size; a NULL word counts the texts."""
    texts = 0

    def slices() -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        nonlocal texts
        for batch in batches:
            for _, run in words.slices(batch.column(0)):
                split = words.split(run, words.WHITESPACE)
                found, first, n = np.unique(split.hashes, return_index=True, return_counts=True)
                texts += len(run)
                yield found, n, words.word_bytes(split, first)

    for found, n, word in words.tally(slices()):
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), word, pa.array(n)], ["hash", "word", "n"])
    yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([None], pa.binary()), pa.array([texts])],
                                     ["hash", "word", "n"])


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of DEPTH bytes (packed), next bytes, and the word of each position."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.diff(offsets)
    raw = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    gap = DEPTH + 1  # DEPTH start marks before each word and one end mark behind it
    line = np.full(int(size.sum()) + gap * len(size), _START, dtype=np.uint64)
    word = np.repeat(np.arange(len(size)), size)
    line[np.arange(len(raw)) + gap * word + DEPTH] = raw
    ends = np.cumsum(size + gap) - 1
    line[ends] = _END
    context = np.zeros(len(line), dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        context[back:] |= line[:-back] << np.uint64(8 * (back - 1))
    at = np.ones(len(line), dtype=np.bool_)
    at[(ends - size)[:, None] - np.arange(1, DEPTH + 1)] = False
    return context[at], line[at], np.repeat(np.arange(len(size)), size + 1)


def _key(context: np.ndarray, depth: int) -> np.ndarray:
    """The last ``depth`` bytes of a context, marked with their number."""
    return (context & np.uint64((1 << 8 * depth) - 1)) | np.uint64(depth << 8 * DEPTH)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, symbol, word = _symbols(batch.column(0))
        n = batch.column(1).to_numpy()[word]
        for depth in range(DEPTH + 1):
            pair, where = np.unique((_key(context, depth) << np.uint64(8)) | symbol, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((pair >> np.uint64(8)).view(np.int64)), pa.array((pair & np.uint64(255)).view(np.int64)),
                 pa.array(np.bincount(where, weights=n).astype(np.int64))], ["context", "symbol", "n"])


@dataclass
class SuffixTree:
    """Sorted states with back-off, and sorted (state, next byte) pairs with probability."""

    states: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    probabilities: np.ndarray

    def next_symbol(self, context: np.ndarray, symbol: np.ndarray, below: int = DEPTH + 1) -> np.ndarray:
        """Probability of each byte after its context, by the longest state of under ``below`` bytes."""
        result, scale = np.full(len(context), 1 / 256), np.ones(len(context))
        open_ = np.arange(len(context))
        for depth in range(below - 1, -1, -1):
            key = _key(context[open_], depth)
            at = np.minimum(np.searchsorted(self.states, key), len(self.states) - 1)
            state = self.states[at] == key if len(self.states) else np.zeros(len(key), np.bool_)
            rows, pair = open_[state], (key[state] << np.uint64(8)) | symbol[open_[state]]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            seen = self.pairs[place] == pair if len(self.pairs) else state[:0]
            result[rows[seen]] = self.probabilities[place[seen]]
            scale[rows[~seen]] *= self.backoffs[at[state][~seen]]
            done = np.zeros(len(open_), np.bool_)
            done[np.flatnonzero(state)[seen]] = True
            open_ = open_[~done]
        return result * scale

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of every word's spelling, given that a word follows."""
        if not len(column):
            return np.empty(0)
        context, symbol, word = _symbols(column)
        return np.exp(np.bincount(word, weights=np.log(self.next_symbol(context, symbol)), minlength=len(column)))


def build_tree(counts: pa.Table) -> SuffixTree:
    """Keep the contexts that pass the divergence test, shortest first, and smooth them.

    A context stays if the likelihood ratio between its own next bytes and the prediction of
    its longest kept suffix exceeds ``DIVERGENCE``.
    """
    context = counts["context"].to_numpy().view(np.uint64)
    symbol, n = counts["symbol"].to_numpy().view(np.uint64), counts["n"].to_numpy().astype(np.float64)
    pair = (context << np.uint64(8)) | symbol
    order = np.argsort(pair)
    context, symbol, n, pair = context[order], symbol[order], n[order], pair[order]
    tree = SuffixTree(*(np.empty(0, t) for t in (np.uint64, np.float64, np.uint64, np.float64)))
    for depth in range(DEPTH + 1):
        own = (context >> np.uint64(8 * DEPTH)) == depth
        state, where = np.unique(context[own], return_inverse=True)
        total, kinds = np.bincount(where, weights=n[own]), np.bincount(where)
        lower = tree.next_symbol(context[own], symbol[own], depth)
        ratio = np.bincount(where, weights=2 * n[own] * np.log(n[own] / total[where] / lower))
        stays = ratio > (DIVERGENCE if depth else -np.inf)
        left = kinds / (total + kinds)  # Witten-Bell smoothing with the shorter context
        smooth = (1 - left[where]) * n[own] / total[where] + left[where] * lower
        kept = stays[where]
        # deeper keys are larger, so the arrays stay sorted
        tree = SuffixTree(np.append(tree.states, state[stays]), np.append(tree.backoffs, left[stays]),
                          np.append(tree.pairs, pair[own][kept]), np.append(tree.probabilities, smooth[kept]))
    return tree


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.bool_)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _empty(*kinds: type) -> list[np.ndarray]:
    return [np.empty(0, k) for k in kinds]


@dataclass
class WordContexts:
    """Sorted contexts with the share they leave to shorter ones, and sorted (context, next word) with discounted shares.

    A context is up to ``CONTEXT_WORDS`` symbols of ``_ID_BITS`` each, the last word lowest.
    """

    states: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray

    def smooth(self, history: np.ndarray, symbol: np.ndarray, single: np.ndarray, depth: int = CONTEXT_WORDS) -> np.ndarray:
        """Probability of symbols after their history, given their probability ``single`` without one.

        Symbol 0 is any other word; its probability is linear in ``single``.
        """
        result = single
        for words_ in range(1, depth + 1):
            own = history & np.uint64((1 << _ID_BITS * words_) - 1)
            whole = own >> np.uint64(_ID_BITS * (words_ - 1)) > 0
            at, state = _find(self.states, own)
            state &= whole
            place, seen = _find(self.pairs, own[state] << np.uint64(_ID_BITS) | symbol[state])
            result = result.copy()
            result[state] = self.backoffs[at[state]] * result[state] + np.where(seen, self.shares[place] if len(self.shares) else 0, 0.0)
        return result


@dataclass
class LanguageModel:
    """Both trees, the frequent words with counts and spelling, and the totals of the training texts.

    ``once`` is the number of words seen a single time, which estimates how often new words come.
    """

    tree: SuffixTree
    contexts: WordContexts
    hashes: np.ndarray
    counts: np.ndarray
    spelling: np.ndarray
    once: int
    texts: int
    tokens: int
    distinct: int

    def base(self, count: np.ndarray | float) -> np.ndarray:
        """log10 probability of tokens with these counts under smoothed unigrams."""
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    @property
    def total(self) -> int:
        """Counts plus the weight of spelling."""
        return self.tokens + self.once + 1

    def single(self, count: np.ndarray | float, spelling: np.ndarray | float) -> np.ndarray:
        """Probability of words without a context: their frequency, smoothed with their spelling."""
        return (count + (self.once + 1) * spelling) / self.total

    @property
    def end(self) -> int:
        """Symbol of the mark behind every text; the frequent words have the symbols from 1 up to it."""
        return len(self.hashes) + 1

    def stream(self, split: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words and ends of some texts in their order, 0 for other words, and what stands before each."""
        at, known = _find(self.hashes, split.hashes)
        symbol = np.insert(np.where(known, at + 1, 0), split.offsets[1:], self.end).astype(np.uint64)
        before = np.concatenate(([np.uint64(self.end)], symbol[:-1]))
        history = before.copy()
        open_ = (before > 0) & (before != self.end)
        for back in range(1, CONTEXT_WORDS):
            earlier = np.concatenate((np.full(back, self.end, np.uint64), before))[: len(before)]
            history[open_] |= earlier[open_] << np.uint64(_ID_BITS * back)
            open_ &= (earlier > 0) & (earlier != self.end)
        return symbol, history


def _count_followers(shared: Broadcast, depth: int):
    """Count (context, next word) over a task, for contexts of ``depth`` words and next words that are frequent enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, contexts, _ = shared.value
        frequent = np.concatenate(([False], model.counts >= LEAST_COUNT, [True]))
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, where = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return found, np.bincount(where, weights=np.concatenate([h[1] for h in held]), minlength=len(found)).astype(np.int64)

        for batch in batches:
            for _, run in words.slices(batch.column(0)):
                symbol, history = model.stream(words.split(run, words.WHITESPACE))
                own = history & np.uint64((1 << _ID_BITS * depth) - 1)
                counts = frequent[symbol.astype(np.int64)] & _find(contexts, own)[1]
                held.append(np.unique(own[counts] << np.uint64(_ID_BITS) | symbol[counts], return_counts=True))
                if len(held) > 1 and sum(len(h[0]) for h in held[1:]) > max(len(held[0][0]), 1_000_000):
                    held = [merged()]
                    if len(held[0][0]) > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["pair", "n"])
                        held = []
        if held:
            found, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pair", "n"])

    return count


def _diverging(followers: DataFrame, shared: Broadcast, depth: int) -> pa.Table:
    """The followers (context, pair, n, total) of the contexts that pass the divergence test.

    The likelihood ratio between a context's own next words and the prediction of its suffix has
    about one unit for each next word by chance alone.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, keys, sums = shared.value
        single = np.concatenate(([0.0], m.single(m.counts, m.spelling), [m.single(m.texts, 0.0)]))
        for batch in batches:
            pair = batch.column(0).to_numpy().view(np.uint64)
            context, symbol = pair >> np.uint64(_ID_BITS), pair & np.uint64((1 << _ID_BITS) - 1)
            lower = m.contexts.smooth(context, symbol, single[symbol.astype(np.int64)], depth - 1)
            yield pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), batch.column(0), batch.column(1),
                                              pa.array(sums[_find(keys, context)[0]]), pa.array(lower)],
                                             ["context", "pair", "n", "total", "lower"])

    rows = stage(followers.mapInArrow(compare, "context bigint, pair bigint, n bigint, total bigint, lower double"), "followers")
    rest, left = F.first("total") - F.sum("n"), 1 - F.sum("lower")
    ratio = 2 * (F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("lower"))) + F.when(
        (rest > 0) & (left > 0), rest * F.log(rest / F.first("total") / left)).otherwise(0.0))
    kinds = F.count(F.lit(1))
    kept = rows.groupBy("context").agg((ratio > kinds + 5 * F.sqrt(2 * kinds) + DIVERGENCE).alias("diverges")).where("diverges")
    return rows.join(kept, "context").select("context", "pair", "n", "total").toArrow()


def _fit_contexts(texts: DataFrame, model: LanguageModel) -> WordContexts:
    """Grow the word tree from single words to longer contexts; each level is one pass over the texts."""
    tree = model.contexts
    # the frequent words, and the mark before a text
    contexts = np.append(np.flatnonzero(model.counts >= LEAST_COUNT) + 1, model.end).astype(np.uint64)
    totals = np.append(model.counts[model.counts >= LEAST_COUNT], model.texts)
    for depth in range(1, CONTEXT_WORDS + 1):
        if not len(contexts):
            break
        shared = texts.sparkSession.sparkContext.broadcast((model, contexts, totals))
        counted = texts.mapInArrow(_count_followers(shared, depth), "pair bigint, n bigint").groupBy("pair").agg(
            F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
        followers = stage(counted, "followers")
        found = _diverging(followers, shared, depth)
        context, pair = (found[c].to_numpy().view(np.uint64) for c in ("context", "pair"))
        share = (found["n"].to_numpy() - 0.5) / found["total"].to_numpy()
        states, where = np.unique(context, return_inverse=True)
        order = np.argsort(pair)
        # longer contexts are larger numbers, so the arrays stay sorted
        tree = WordContexts(np.append(tree.states, states), np.append(tree.backoffs, 1 - np.bincount(where, weights=share, minlength=len(states))),
                            np.append(tree.pairs, pair[order]), np.append(tree.shares, share[order]))
        model.contexts = tree
        # a longer context is a frequent pair whose last word is a state
        last = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
        ends = texts.sparkSession.createDataFrame([(int(x),) for x in states if x != model.end], "last bigint")
        longer = followers.withColumn("last", last).join(
            F.broadcast(ends), "last", "left_semi").select("pair", "n").toArrow()
        order = np.argsort(longer["pair"].to_numpy())
        contexts, totals = longer["pair"].to_numpy()[order].view(np.uint64), longer["n"].to_numpy()[order]
    return tree


def fit_language_model(docs: DataFrame, text_col: str = "text") -> tuple[LanguageModel, DataFrame]:
    """The model, and the staged table (hash, word, n) of all different words in ``docs``."""
    prepare(docs.sparkSession)
    counted = stage(docs.select(text_col).mapInArrow(_count_words, "hash bigint, word binary, n bigint").groupBy(
        "hash", "word").agg(F.sum("n").alias("n")), "vocabulary")
    vocabulary = counted.where("word IS NOT NULL")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("word").alias("distinct"),
                         F.count_if(F.col("word").isNotNull() & (F.col("n") == 1)).alias("once"),
                         F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0)).alias("texts")).first()
    contexts = stage(vocabulary.select("word", "n").mapInArrow(
        _count_contexts, "context bigint, symbol bigint, n bigint").groupBy("context", "symbol").agg(
        F.sum("n").alias("n")), "contexts")
    total = contexts.where("context = 0").agg(F.sum("n")).first()[0] or 0
    # at most (DEPTH + 1) / LEAST_SHARE contexts reach this share, whatever the size of the corpus
    frequent = contexts.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= LEAST_SHARE * total)
    tree = build_tree(contexts.join(frequent, "context").select("context", "symbol", "n").toArrow())
    # the frequent words: as many whole steps of frequency from the top as HEAD_WORDS allows
    step = F.floor(F.log2("n") * 8).cast("int")
    least, size = 1 << 30, 0
    for row in vocabulary.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        size += row["count"]
        if size > HEAD_WORDS:
            break
        least = row["step"]
    head = vocabulary.where(step >= least).toArrow().combine_chunks()
    order = np.argsort(head["hash"].to_numpy().view(np.uint64))
    spelling = np.concatenate([tree.score(c) for c in head["word"].chunks] or [np.empty(0)])
    model = LanguageModel(tree, WordContexts(*_empty(np.uint64, np.float64, np.uint64, np.float64)),
                          head["hash"].to_numpy().view(np.uint64)[order], head["n"].to_numpy()[order], spelling[order],
                          totals["once"], totals["texts"], totals["tokens"], totals["distinct"] + (totals["texts"] > 0))
    model.contexts = _fit_contexts(docs.select(text_col), model)
    return model, vocabulary


def score_texts(docs: DataFrame, model: LanguageModel, vocabulary: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per text: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The tokens of a text are its words, with A-Z in lower case, and one end.  ``n_known`` counts
    the tokens seen in training.  ``base_score`` is their log10 probability under unigrams with
    0.1 added to each count, ``score`` the one under the suffix trees.

    NULL texts count as empty: they have only the end.  Repeated rows give repeated results,
    and other columns are ignored.  With no training texts, all words are unknown.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: LanguageModel = shared.value
        single = np.concatenate(([1.0], m.single(m.counts, m.spelling), [m.single(max(m.texts, 0.5), 0.0)]))
        base = np.concatenate(([0.0], m.base(m.counts), [m.base(m.texts)]))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, run in words.slices(batch.column(1)):
                split = words.split(run, words.WHITESPACE)
                symbol, history = m.stream(split)
                at = symbol.astype(np.int64)
                n = np.diff(split.offsets) + 1
                text = np.repeat(np.arange(len(run)), n)
                # other words have the probability 1 here: their own one is multiplied in below
                scores = np.log10(m.contexts.smooth(history, symbol, single[at]))
                rare = np.flatnonzero(np.delete(at, np.cumsum(n) - 1) == 0)
                hashes, example, where = np.unique(split.hashes[rare], return_index=True, return_inverse=True)
                spelling = m.tree.score(words.word_bytes(split, rare[example]))
                cuts = np.searchsorted(rare, split.offsets).astype(np.int32)
                total = lambda values: np.bincount(text, weights=values, minlength=len(run))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(len(run))), batch.column(0).slice(first, len(run)), pa.array(n),
                    pa.array(total((at > 0) & (at < m.end)).astype(np.int64) + (m.texts > 0)),
                    pa.array(total(base[at])), pa.array(total(scores)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
                        [pa.array(hashes[where].view(np.int64)), pa.array(spelling[where])], ["hash", "spelling"])),
                ], ["row", "id", "n_tokens", "n_known", "base_score", "score", "rare"])
                row += len(run)

    kind = docs.schema[id_col].dataType.simpleString()
    scored = stage(docs.select(id_col, text_col).mapInArrow(
        score, f"row bigint, id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, "
               "rare array<struct<hash: bigint, spelling: double>>"), "scores")
    rare = scored.select("row", F.inline("rare"))
    count = F.coalesce("n", F.lit(0))
    base = F.log10((count + 0.1) / F.lit(model.tokens + 0.1 * (model.distinct + 1)))
    single = F.log10((count + (model.once + 1) * F.col("spelling")) / F.lit(float(model.total)))
    rest = rare.join(vocabulary.select("hash", "n"), "hash", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(base).alias("more_base"), F.sum(single).alias("more_score"))
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
