"""Spelling variants in a corpus: words one letter apart, and the common form of rare ones.

1. Texts become a table of all different words with their counts.
2. Two words are one edit apart only if they share the first or the second half of the
   shorter one.  These halves are the keys that bring words together, so no task needs the
   whole vocabulary.
3. The words of a key are arranged in a trie whose levels are the counts of successive
   groups of letters.  An edit adds a letter to one group, takes one from a group, or both.
   The search for a word's neighbours goes down the trie depth first and may spend one
   surplus and one deficit letter on its way.  The words at the leaves are compared letter by letter.
4. Every key returns one row for each word: the number of its neighbours and the most
   frequent one.  So the rows grow with the vocabulary, not with the number of pairs.

Letters are A-Z, a-z and U+00C0 to U+00FF.  Inside the tasks a word is Latin-1 text, one byte for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .tables import prepare, stage

LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10
#: Letters are dealt to this many groups by their code.
LETTER_GROUPS = 11
#: Rows of whole keys that are searched together, and steps of the search taken together.
KEY_ROWS = 200_000
SEARCH_STEPS = 2_000_000

_OTHER = bytes(b for b in range(256) if not (0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0xC0))


def _word_counts(least_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
            for batch in batches:
                for _, run in words.slices(batch.column(0)):
                    split = words.split([t.decode("utf-8", "replace").encode("latin-1", "replace") for t in run], _OTHER)
                    long = np.flatnonzero(split.ends - split.starts >= least_letters)
                    found, first, n = np.unique(split.hashes[long], return_index=True, return_counts=True)
                    yield found, n, words.word_bytes(split, long[first])

        for _, n, word in words.tally(slices()):
            yield pa.RecordBatch.from_arrays([word, pa.array(n)], ["word", "n"])

    return count


def _trie(keys: np.ndarray, letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words in the trie, and their letter counts in that order; level 0 is the key."""
    word = np.repeat(np.arange(len(keys)), np.diff(offsets))
    counts = np.bincount(word * LETTER_GROUPS + letters % LETTER_GROUPS, minlength=len(keys) * LETTER_GROUPS)
    levels = np.column_stack((np.unique(keys, return_inverse=True)[1], counts.reshape(-1, LETTER_GROUPS)))
    order = np.lexsort(levels.T[::-1])
    return order, levels[order]


def _candidates(levels: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (word, other) whose keys are equal and whose letter counts are within the budget.

    ``levels`` are the sorted rows of the trie and ``asks`` the positions that search.  Each
    part of the search holds about ``SEARCH_STEPS`` steps at most and is followed to the leaves before the next.
    """
    depth = levels.shape[1]
    new = np.ones(len(levels), dtype=np.bool_)
    new[1:] = levels[1:, 0] != levels[:-1, 0]
    starts = [np.flatnonzero(new)]  # first row of each node, by level
    for level in range(1, depth):
        new[1:] |= levels[1:, level] != levels[:-1, level]
        starts.append(np.flatnonzero(new))
    children = [np.append(np.searchsorted(below, own), len(below)) for own, below in zip(starts, starts[1:], strict=False)]
    root = np.searchsorted(starts[0], asks, side="right") - 1
    spent = np.zeros(len(asks), dtype=np.int8)  # 1 for a surplus letter, 2 for a deficit letter
    parts = [(0, asks, root, spent)]
    while parts:
        level, word, node, spent = parts.pop()
        if level == depth - 1:
            first, size = starts[level][node], np.diff(np.append(starts[level], len(levels)))[node]
            yield np.repeat(word, size), np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            continue
        first = children[level][node]
        size = children[level][node + 1] - first
        total = np.cumsum(size)
        if total[-1] > SEARCH_STEPS and len(word) > 1:
            half = max(1, int(np.searchsorted(total, total[-1] // 2)))
            parts += [(level, word[half:], node[half:], spent[half:]), (level, word[:half], node[:half], spent[:half])]
            continue
        below = np.repeat(first - total + size, size) + np.arange(total[-1])
        word, spent = np.repeat(word, size), np.repeat(spent, size)
        gap = levels[starts[level + 1][below], level + 1] - levels[word, level + 1]
        cost = np.where(gap == 1, 1, np.where(gap == -1, 2, 0)).astype(np.int8)
        goes = (np.abs(gap) <= 1) & (cost & spent == 0)
        if goes.any():
            parts.append((level + 1, word[goes], below[goes], (cost | spent)[goes]))


def _common(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """Number of equal letters from positions ``a`` and ``b`` on, ``most`` at most."""
    same = np.zeros(len(a), dtype=np.int64)
    open_ = np.flatnonzero(most > 0)
    at = 0
    while len(open_):
        open_ = open_[letters[a[open_] + at * step] == letters[b[open_] + at * step]]
        at += 1
        same[open_] = at
        open_ = open_[most[open_] > at]
    return same


def _neighbours(rows: pa.Table) -> pa.RecordBatch:
    """For each word of the keys in ``rows``: its neighbours and the most frequent one."""
    column = rows["word"].combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    letters = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    size, shorter, back = np.diff(offsets), rows["shorter"].to_numpy(), rows["back"].to_numpy()
    order, levels = _trie(rows["key"].to_numpy(), letters, offsets)
    near = np.zeros(len(rows), dtype=np.int64)
    # neighbours are ranked by falling count, then by word
    ranked = pc.sort_indices(rows, sort_keys=[("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(rows), dtype=np.int64)
    rank[ranked] = np.arange(len(rows))
    best = np.full(len(rows), len(rows))
    for a, b in _candidates(levels, np.flatnonzero((size == shorter)[order])):
        once = (size[order[b]] > size[order[a]]) | (b > a)  # of two words of one length, the first finds the second
        a, b = order[a[once]], order[b[once]]
        front = _common(letters, offsets[a], offsets[b], size[a], 1)
        open_ = (front < size[a]) | (size[b] > size[a])
        open_ &= ~back[a] | (front < shorter[a] // 2)  # pairs with one first half belong to its key
        a, b, front = a[open_], b[open_], front[open_]
        rest = _common(letters, offsets[a + 1] - 1, offsets[b + 1] - 1, size[a] - front, -1)
        found = front + rest + (size[a] == size[b]) == size[a]
        for own, other in ((a[found], b[found]), (b[found], a[found])):
            near += np.bincount(own, minlength=len(rows))
            np.minimum.at(best, own, rank[other])
    has = np.flatnonzero(near)
    form = pa.array(ranked[best[has]])
    return pa.RecordBatch.from_arrays(
        [column.take(pa.array(has)), pa.array(near[has]), rows["n"].combine_chunks().take(form), column.take(form)],
        ["word", "n_near", "form_n", "form"])


def _by_whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by key, in runs of whole keys of about ``KEY_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < KEY_ROWS:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        key = rows["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield _neighbours(rows.slice(0, cut).combine_chunks())
        held = rows.slice(cut).to_batches()
    if sum(map(len, held)):
        yield _neighbours(pa.Table.from_batches(held).combine_chunks())


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) reaches.

    A form is ``FORM_RATIO`` times as frequent as its word, so chains are short and end.
    Each pass doubles the steps taken.
    """
    links = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: ``word``, its count ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    Words are maximal runs of letters with A-Z in lower case, at least ``least_letters`` long
    and found at least ``least_count`` times.  ``n_near`` counts the words that differ by one
    inserted, deleted or replaced letter.  ``form`` is the most frequent of them, the first in
    code-point order among equals, if it is at least ``form_ratio`` times as frequent as the
    word; else it is NULL.  ``root`` is the end of the chain of forms, and the word itself without a form.

    NULL texts have no words.  Repeated rows count each time, other columns are ignored, and
    an empty table gives an empty result.
    """
    if form_ratio < 2:
        raise ValueError("form_ratio must be at least 2, so that chains of forms end")
    prepare(docs.sparkSession)
    vocabulary = stage(docs.select(F.col(text_col).cast("string")).mapInArrow(
        _word_counts(least_letters), "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_count), "vocabulary")
    # a word meets words of its own length and of one letter more, and as the longer one those of one less
    size = F.octet_length("word")
    roles = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    sides = roles.select("word", "n", "shorter", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), half.alias("half"))
    piece = F.when(F.col("back"), F.expr("substring(word, octet_length(word) - (shorter - half) + 1, shorter - half)")
                   ).otherwise(F.expr("substring(word, 1, half)"))
    keyed = sides.select("word", "n", "shorter", "back", F.xxhash64("shorter", "back", piece).alias("key"))
    near = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _by_whole_keys, "word binary, n_near bigint, form_n bigint, form binary")
    order = F.struct((-F.col("form_n")).alias("rank"), "form")
    merged = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                               F.lit(None).cast("binary").alias("form")).union(
        near.select("word", F.lit(None).cast("long"), "n_near", "form_n", "form")).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(F.when(F.col("form").isNotNull(), order)).alias("best"))
    form_n = -F.col("best.rank")
    is_form = form_n >= form_ratio * F.col("n")
    found = stage(merged.select("word", "n", "n_near", F.when(is_form, F.col("best.form")).alias("form"),
                                F.when(is_form, form_n).alias("form_n")), "variants")
    roots = _roots(found.where("form IS NOT NULL"))

    def text(name: str):
        return F.decode(name, "ISO-8859-1").alias(name)

    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(
        text("word"), "n", "n_near", text("form"), "form_n", text("root"))
