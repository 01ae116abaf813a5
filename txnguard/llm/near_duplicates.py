"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Every text becomes its set of distinct word shingles, one digest of that set and its
   sketch.  Documents with equal sets form a class, and one document stands for it.
2. Groups of registers are keys.  Documents that share a key are compared by the joint
   likelihood of their registers; only pairs that may reach the similarity go on.
3. Their links are confirmed on the full sets.  The first pass checks a few likely links
   for each document, which ties most groups together.  The second brings the full sets of
   the rest to their keys and checks every possible pair whose ends are still apart.  So no
   link between components is left out, a group of n mutual copies costs about n checks
   instead of n squared, and a key never returns more links than it has documents.

The number of keys follows from the similarity: a pair that just reaches it shares no key with
a probability of at most ``MISSED``.  That takes 16 keys at 0.85 and 23 at 0.80.  Keys shared by more than ``BLOCK`` documents are split into pairs of
blocks, which are compared in separate tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import sketches, words
from .components import connected_components
from .tables import prepare, small, stage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
KEY_REGISTERS = 4
MISSED = 7.5e-6
BLOCK = 2_000
DEVIATIONS = 5.0
BROADCAST_ROWS = 1_000_000


def key_count(percent: int) -> int:
    """Number of keys with which pairs at this similarity are missed as rarely as ``MISSED`` says."""
    shared = (percent / 100) ** KEY_REGISTERS
    keys = math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1
    if keys * KEY_REGISTERS > sketches.REGISTERS:
        raise ValueError(f"a similarity of {percent} percent needs more than {sketches.REGISTERS} registers")
    return keys


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.slices(batch.column(1)):
            hashes, offsets = words.distinct_shingles(words.split(texts, words.WHITESPACE), SHINGLE_WORDS)
            registers = sketches.sketch(hashes, offsets)
            cuts = offsets.tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)),
                pa.array(np.diff(offsets)),
                pa.array([hashlib.blake2b(hashes[a:b], digest_size=16).digest()
                          for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                pa.array([row.tobytes() for row in registers], pa.binary()),
            ], ["id", "n_shingles", "digest", "registers"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.slices(batch.column(1)):
            hashes, offsets = words.distinct_shingles(words.split(texts, words.WHITESPACE), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64))),
            ], ["node", "shingles"])


def _possible_pairs(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and estimates of the pairs with one key and two roots that may reach the similarity.

    A pair that shares several keys is returned for the first of them only.
    """
    key, sizes, roots = rows["key"].to_numpy(), rows["n_shingles"].to_numpy(), rows["root"].to_pandas().to_numpy()
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), dtype=np.uint16).reshape(len(key), -1)
    parts, number = registers[:, : key_count(percent) * KEY_REGISTERS].copy().view(np.uint64), rows["number"].to_numpy()
    end = np.searchsorted(key, key, side="right")
    similarity = percent / 100
    fewest = sketches.REGISTERS * similarity - (DEVIATIONS + 1) * np.sqrt(
        sketches.REGISTERS * similarity * (1 - similarity))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    at, distance = np.arange(len(key)), 1
    while len(at := at[at + distance < end[at]]):
        a = at[roots[at] != roots[at + distance]]
        b = a + distance
        near = np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * percent
        a, b = a[near], b[near]
        near = (registers[a] == registers[b]).sum(axis=1) >= fewest
        a, b = a[near], b[near]
        first = (parts[a] == parts[b]).argmax(axis=1) == number[a]
        a, b = a[first], b[first]
        possible, estimate = sketches.may_reach(registers[a], registers[b], sizes[a], sizes[b],
                                                similarity, DEVIATIONS)
        found.append((a[possible], b[possible], estimate[possible]))
        distance += 1
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _likely_links(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """For each node its likeliest partner, and its link to the node with most partners under the key."""
    a, b, estimate = _possible_pairs(rows, percent)
    ends, partners = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.lexsort((-np.concatenate((estimate, estimate)), ends))
    best = order[np.flatnonzero(np.diff(ends[order], prepend=-1))]
    key = rows["key"].to_numpy()
    cuts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    group = np.searchsorted(cuts, np.arange(len(key)), side="right") - 1
    hub = np.lexsort((-np.bincount(ends, minlength=len(key)), group))[cuts][group]
    to_hub = (a == hub[a]) | (b == hub[b])
    return _links(rows, np.concatenate((ends[best], a[to_hub])), np.concatenate((partners[best], b[to_hub])))


def _links(rows: pa.Table, a: np.ndarray | list[int], b: np.ndarray | list[int]) -> pa.RecordBatch:
    nodes = rows["node"].combine_chunks()
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(a, pa.int64())), nodes.take(pa.array(b, pa.int64()))], ["a", "b"])


def _undecided(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """The rows that are part of any possible pair, each once."""
    a, b, _ = _possible_pairs(rows, percent)
    at = pa.array(np.unique(np.concatenate((a, b))))
    return rows.select(["node", "key", "number"]).take(at).combine_chunks().to_batches(max_chunksize=None)[0] if len(
        at) else pa.RecordBatch.from_pylist([], rows.select(["node", "key", "number"]).schema)


def _confirmed_links(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Links between different roots, confirmed on the full sets; a link that closes a circle is left out."""
    a, b, estimate = _possible_pairs(rows, percent)
    sets = {i: rows["shingles"][i].values.to_numpy().view(np.uint64) for i in np.unique(np.concatenate((a, b))).tolist()}
    roots = rows["root"].to_pylist()
    above = {r: r for r in roots}

    def top(x):
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    links = []
    for i in np.argsort(-estimate, kind="stable").tolist():
        x, y = int(a[i]), int(b[i])
        if top(roots[x]) == top(roots[y]):
            continue
        place = sets[y].searchsorted(sets[x])
        common = int((sets[y].take(place, mode="clip") == sets[x]).sum())
        if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
            above[top(roots[x])] = top(roots[y])
            links.append((x, y))
    return _links(rows, [x for x, _ in links], [y for _, y in links])


def _for_whole_keys(work):
    """Apply ``work`` to rows sorted by key, never splitting the rows of a key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of a key that may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([held, rows]) if held is not None else rows).combine_chunks()
            if not len(rows):
                continue
            key = rows["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            held = rows.slice(cut)
            if cut:
                yield work(rows.slice(0, cut).combine_chunks())
        if held is not None and len(held):
            yield work(held.combine_chunks())

    return run


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Rows (node, key, number) whose key also holds a node of another root; keys of many nodes are split.

    A key of more than ``BLOCK`` nodes becomes one key for every pair of blocks.
    """
    shared = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low != high").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    held = keys.join(shared, "key").select(
        "node", "key", "number", "blocks", own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return held.select("node", F.when(F.col("blocks") == 1, F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"), "number")


def _by_key(rows: DataFrame, work, columns: str) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_for_whole_keys(work), columns)


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Staged shingle sets of the nodes in ``wanted``, made from their texts."""
    kind = docs.schema["id"].dataType.simpleString()
    wanted = small(stage(wanted.distinct().toDF("id"), "wanted"), BROADCAST_ROWS)
    return stage(docs.join(wanted, "id", "left_semi").mapInArrow(
        _shingle_sets, f"node {kind}, shingles array<bigint>"), "shingle-sets")


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    pairs = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    sets = _shingles_of(docs, pairs.select("a").union(pairs.select("b")))
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of distinct 5-word shingles have a Jaccard
    similarity of ``similarity_percent`` or more, and ``component_id`` is the smallest id that a document
    reaches over links.  ``kept`` marks the document with that id.

    A text of one to four words has its whole sequence as its only shingle.  A text that is
    NULL or without words has no shingle and no link.  Rows with the same id count as one
    document.  Rows without an id are linked with nothing and kept, with a NULL component.
    Other columns are ignored; an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    summaries = stage(docs.mapInArrow(
        _summaries, f"id {kind}, n_shingles bigint, digest binary, registers binary"), "sketches")
    filled = summaries.where("n_shingles > 0 AND id IS NOT NULL")
    classes = stage(filled.groupBy("digest").agg(F.min("id").alias("node")), "classes")
    nodes = stage(filled.join(classes, (filled.digest == classes.digest) & (filled.id == classes.node), "left_semi")
                  .select(F.col("id").alias("node"), "n_shingles", "registers"), "nodes")
    width = 2 * KEY_REGISTERS
    keys = nodes.select("node", F.posexplode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(key_count(similarity_percent))])).alias("number", "key"))
    pair, row = f"a {kind}, b {kind}", f"node {kind}, key bigint, number int"

    alone = F.col("node").alias("root")
    likely = _shared_keys(keys.select("*", alone)).join(nodes.select("*", alone), "node")
    links = stage(_confirmed(docs, _by_key(likely, partial(_likely_links, percent=similarity_percent), pair),
                             similarity_percent), "links")

    roots = stage(connected_components(links), "roots")
    root = F.coalesce("root", "node").alias("root")
    rooted = nodes.join(roots, "node", "left").select(*nodes.columns, root)
    apart = _shared_keys(keys.join(roots, "node", "left").select(*keys.columns, root)).join(rooted, "node")
    open_ = stage(_by_key(apart, partial(_undecided, percent=similarity_percent), row), "undecided")
    full = open_.join(rooted, "node").join(_shingles_of(docs, open_.select("node")), "node")
    roots = connected_components(links.union(
        _by_key(full, partial(_confirmed_links, percent=similarity_percent), pair)))
    owners = classes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    found = summaries.join(owners, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
