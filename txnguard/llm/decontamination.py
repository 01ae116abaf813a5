"""Benchmark passages in training documents: a prefix-filtered set join with exact checks.

Benchmark items are cut into windows of ``WINDOW`` words.  A document contains a window only
if it contains all the window's shingles, so one shingle is enough to look for: the one
that is rarest in the documents.  This prefix is looked up among the document's shingles.
Its place in the window gives the only possible place of the whole window, which must lie
within the document, and there all its words are compared.

Each document is searched where it lies, without a shuffle.  The windows go to the tasks in
blocks of ``BLOCK_WINDOWS``; with a larger benchmark, documents run through one step for
every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .tables import prepare, stage

WINDOW = 13
SHINGLE = 3
BLOCK_WINDOWS = 200_000
CONTAMINATED_PERCENT = 5
_FILTER_BITS = 20


def _windows(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct windows of every item, as word hashes."""
    for batch in texts:
        for first, run in words.slices(batch.column(1)):
            split = words.split(run, words.NON_ALPHANUMERIC)
            ids, rows = [], []
            for i, item in enumerate(batch.column(0).slice(first, len(run)).to_pylist()):
                own = split.hashes[split.offsets[i] : split.offsets[i + 1]].view(np.int64)
                found = {tuple(own[k : k + WINDOW].tolist()) for k in range(max(len(own) - WINDOW + 1, min(len(own), 1)))}
                ids += [item] * len(found)
                rows += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(rows, pa.list_(pa.int64()))],
                                             ["item", "window"])


class _Lookup:
    """Positions of hashes in a sorted table, with a bitmap that rules most of them out."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bitmap = np.zeros(1 << _FILTER_BITS, dtype=np.bool_)
        self.bitmap[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the table, and the first place of each there."""
        at = np.flatnonzero(self.bitmap[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.searchsorted(self.keys, hashes[at])
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == hashes[at[known]]
        return at[known], place[known]


@dataclass
class WindowIndex:
    """Windows of one length, sorted by the hash of their rarest shingle."""

    length: int
    rarest: np.ndarray
    place: np.ndarray
    content: np.ndarray
    items: list[list[str]]

    def __post_init__(self) -> None:
        self.lookup = _Lookup(np.unique(self.rarest))
        self.first = np.append(np.searchsorted(self.rarest, self.lookup.keys), len(self.rarest))

    def occurrences(self, split: words.Words, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions at which windows start, and the windows."""
        at, key = self.lookup.find(shingles)
        many = self.first[key + 1] - self.first[key]
        window = np.repeat(self.first[key], many) + _ramp(many)
        start = np.repeat(at, many) - self.place[window]
        text_end = split.offsets[1:][np.searchsorted(split.offsets, np.repeat(at, many), side="right") - 1]
        text_start = split.offsets[:-1][np.searchsorted(split.offsets, np.repeat(at, many), side="right") - 1]
        inside = (start >= text_start) & (start + self.length <= text_end)
        start, window = start[inside], window[inside]
        for k in range(self.length):
            same = split.hashes[start + k] == self.content[window, k]
            start, window = start[same], window[same]
        return start, window


def _ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counts[0] - 1, 0, 1, ... counts[1] - 1, and so on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _shingle_size(length: int) -> int:
    return min(SHINGLE, length)


def _count(tables: dict[int, np.ndarray]):
    """Counts the shingles of the tables in documents: a row per shingle and task."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {size: _Lookup(keys) for size, keys in tables.items()}
        sums = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in tables.items()}
        for batch in batches:
            for _, run in words.slices(batch.column(0)):
                split = words.split(run, words.NON_ALPHANUMERIC)
                for size, lookup in lookups.items():
                    _, place = lookup.find(words.runs(split.hashes, size))
                    sums[size] += np.bincount(place, minlength=len(sums[size]))
        for size, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), size)), pa.array(tables[size][seen].view(np.int64)), pa.array(total[seen])],
                ["size", "shingle", "n"])

    return counts


def _index(docs: DataFrame, windows: pa.Table) -> list[WindowIndex]:
    """An index for each window length, by the frequency of shingles in all documents."""
    values = windows["window"].combine_chunks()
    lengths = np.diff(values.offsets.to_numpy())
    hashes, items = values.flatten().to_numpy().view(np.uint64), windows["items"].to_pylist()
    starts = values.offsets.to_numpy()[:-1] - values.offsets[0].as_py()
    own = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    content = {n: hashes[starts[at][:, None] + np.arange(n)] for n, at in own.items()}
    shingles = {n: np.stack([words.runs(w, _shingle_size(n)) for w in c]) for n, c in content.items()}
    tables = {size: np.unique(np.concatenate([x.ravel() for n, x in shingles.items() if _shingle_size(n) == size]))
              for size in {_shingle_size(n) for n in shingles}}
    counted = docs.select("text").mapInArrow(_count(tables), "size bigint, shingle bigint, n bigint").groupBy(
        "size", "shingle").agg(F.sum("n").alias("n")).toArrow()
    result = []
    for n, at in own.items():
        table = tables[_shingle_size(n)]
        rows = counted.filter(pc.equal(counted["size"], _shingle_size(n)))
        frequency = np.zeros(len(table), dtype=np.int64)
        frequency[np.searchsorted(table, rows["shingle"].to_numpy().view(np.uint64))] = rows["n"].to_numpy()
        place = frequency[np.searchsorted(table, shingles[n])].argmin(axis=1)
        rarest = shingles[n][np.arange(len(at)), place]
        order = np.argsort(rarest, kind="stable")
        result.append(WindowIndex(n, rarest[order], place[order], content[n][order], [items[i] for i in at[order]]))
    return result


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _search(index):
    """Adds the words covered by the windows of a broadcast index, and their items."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in words.slices(batch.column("text")):
                rows = batch.slice(first, len(run))
                yield _add_hits(rows, words.split(run, words.NON_ALPHANUMERIC), index.value)

    return search


def _add_hits(rows: pa.RecordBatch, split: words.Words, index: list[WindowIndex]) -> pa.RecordBatch:
    spans, items = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
    edges = np.zeros(len(split.hashes) + 1, dtype=np.int64)
    found: dict[int, set[str]] = {}
    for part in index:
        start, window = part.occurrences(split, words.runs(split.hashes, _shingle_size(part.length)))
        np.add.at(edges, start, 1)
        np.add.at(edges, start + part.length, -1)
        text = np.searchsorted(split.offsets, start, side="right") - 1
        for t, w in set(zip(text.tolist(), window.tolist(), strict=True)):
            found.setdefault(t, set()).update(part.items[w])
    depth = np.cumsum(edges)
    for t, names in found.items():
        a, b = split.offsets[t], split.offsets[t + 1]
        covered = depth[a:b] > 0
        for span in spans[t]:
            covered[span["start"] : span["end"]] = True
        cuts = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
        spans[t] = [{"start": s, "end": e} for s, e in cuts.reshape(-1, 2).tolist()]
        items[t] = sorted(names.union(items[t]))
    columns = {"n_words": pa.array(np.diff(split.offsets)), "spans": pa.array(spans, _SPANS),
               "items": pa.array(items, pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays(
        [columns.get(name, rows.column(name)) for name in rows.schema.names], rows.schema.names)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items``, ``spans``, ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters, in lower case.  Every 13
    consecutive words of a benchmark item are a window; a shorter item is one window.
    ``spans`` are the word ranges (end exclusive) that windows cover, ``n_hit`` their words,
    and ``items`` the ids of items with a window in the document, as sorted strings.  A
    document is ``contaminated`` if at least 5 % of its words are hit.

    Texts that are NULL or without words have no hits, as documents and as items.  Items
    with a NULL id are named ``''``.  Repeated rows give repeated results, other columns are
    ignored, and an empty benchmark leaves every document clean.
    """
    spark = docs.sparkSession
    prepare(spark)
    cut = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")), F.col(item_text_col)).mapInArrow(
        _windows, "item string, window array<bigint>")
    windows = stage(cut.groupBy("window").agg(F.collect_set("item").alias("items")), "windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.select("id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)").alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("items"))
    for block in range(max(blocks, 1)):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(blocks, 1))) == block).toArrow()
        index = _index(docs, own) if len(own) else []
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(index)), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).select(
        F.col("id").alias(id_col), "n_words", "n_hit", "items", "spans",
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"))).alias("contaminated"))
