"""Removing lines that many documents share, with an index that can also forget documents.

The index consists of three staged tables:

* ``references``: one row for each line of an inserted (+1) or deleted (-1) document.  Their
  sums are the exact reference counts.
* ``repeated``: the lines found in enough documents, their number and the largest id.
* ``filters``: cuckoo filters of the repeated lines, one for each shard of the lines' hashes.

A batch of documents changes only the counts of its own lines.  Lines that reach the limit
enter their shard's filter, and lines that fall below it leave the filter again.  So the
index after a deletion equals one that never held the document.

To clean texts, every task tests its lines in the filters and looks up only those that may
be repeated.  Filters of more than ``FILTER_BYTES`` in total are not sent to the tasks; then
all lines are looked up, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cuckoo import CuckooFilter
from .tables import prepare, stage

LEAST_DOCUMENTS = 3
LEAST_CHARACTERS = 20
#: A power of two up to 256.
SHARDS = 64
FILTER_BYTES = 64 << 20
_WHITESPACE = " \t\n\v\f\r"


class LineIndex(NamedTuple):
    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    least_documents: int


def _line_hash(line: str) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; None for short lines."""
    line = line.strip(_WHITESPACE)
    return hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest() if len(
        line) >= LEAST_CHARACTERS else None


def _halves(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), dtype=np.uint64).reshape(-1, 2)


def _references(test: Callable[[np.ndarray], np.ndarray] | None = None):
    """Rows (line, id) for the different long lines of each document, with ``test`` only those that pass it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], []
            for text in batch.column(1):
                own = {_line_hash(line) for line in (text.as_py() or "").split("\n")} - {None}
                found += own
                size.append(len(own))
            row = np.repeat(np.arange(len(size)), size)
            if test is not None and found:
                passed = np.flatnonzero(test(_halves(found)))
                found, row = [found[i] for i in passed.tolist()], row[passed]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(0).take(pa.array(row))], ["line", "id"])

    return find


def _lines_of(docs: DataFrame, id_col: str, text_col: str, test=None) -> DataFrame:
    prepare(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    return named.mapInArrow(_references(test), f"line binary, id {named.schema['id'].dataType.simpleString()}")


def _changed_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New filters from rows sorted by shard and kind: the old filter (0), deleted lines (1), inserted lines (2)."""
    shard, own = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([len(own.layers)]), pa.array([own.to_bytes()])],
                                          ["shard", "layers", "filter"])

    for batch in batches:
        shards, kinds = batch["shard"].to_numpy(), batch["kind"].to_numpy()
        cuts = np.flatnonzero(np.diff(shards * 3 + kinds, prepend=-1))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(batch)], strict=True):
            if shards[a] != shard:
                if own is not None:
                    yield row()
                shard, own = int(shards[a]), None
            if kinds[a] == 0:
                own = CuckooFilter.from_bytes(batch["value"][a].as_py(), batch["n"][a].as_py())
                continue
            own = own or CuckooFilter.sized(batch["n"][a].as_py())
            hashes = _halves(batch["value"].slice(a, b - a).to_pylist())[:, 0]
            (own.delete if kinds[a] == 1 else own.insert)(hashes)
    if own is not None:
        yield row()


def _update_filters(old: DataFrame | None, gone: DataFrame, new: DataFrame) -> DataFrame:
    """Apply deleted and inserted lines to the filters, each shard on its own."""
    sizes = new.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    rows = new.select("shard", "line").join(F.broadcast(sizes), "shard").select("shard", F.lit(2).alias("kind"), "n", F.col("line").alias("value")).union(
        gone.select("shard", F.lit(1), F.lit(0).cast("long"), "line"))
    if old is not None:
        rows = rows.union(old.select("shard", F.lit(0), "layers", "filter"))
    return stage(rows.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(
        _changed_filters, "shard bigint, layers bigint, filter binary"), "line-filters")


def _changed(index: LineIndex | None, docs: DataFrame, change: int, id_col: str, text_col: str,
             least_documents: int) -> LineIndex:
    own = stage(_lines_of(docs, id_col, text_col).withColumn("change", F.lit(change)), "line-references")
    references, touched = own, None
    if index is not None:
        references, touched = index.references.union(own), stage(own.select("line").distinct(), "lines")
    rows = references if touched is None else references.join(touched, "line", "left_semi")
    held = rows.groupBy("line", "id").agg(F.sum("change").alias("change")).where("change > 0")
    # the ninth byte of the hash chooses the shard
    shard = F.conv(F.hex(F.substring("line", 9, 1)), 16, 10).cast("long") % SHARDS
    counted = stage(held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).where(
        F.col("n") >= least_documents).select(shard.alias("shard"), "line", "n", "last"), "repeated-lines")
    if index is None:
        return LineIndex(references, counted, _update_filters(None, counted.limit(0), counted), least_documents)
    before = index.repeated.join(touched, "line", "left_semi").select("shard", "line", "n", "last")
    filters = _update_filters(index.filters, before.join(counted, "line", "left_anti").select("shard", "line"),
                              counted.join(before, "line", "left_anti").select("shard", "line"))
    repeated = stage(index.repeated.join(touched, "line", "left_anti").select("shard", "line", "n", "last").union(counted),
                     "repeated-lines")
    return LineIndex(references, repeated, filters, least_documents)


def insert_documents(docs: DataFrame, index: LineIndex | None = None, id_col: str = "doc_id", text_col: str = "text",
                     least_documents: int = LEAST_DOCUMENTS) -> LineIndex:
    """The index with the lines of ``docs`` added; without ``index``, a new one.

    Rows with the same id count as one document.  Rows without an id or a text are not
    counted.  A document has to be deleted as often as it was inserted.
    """
    return _changed(index, docs, 1, id_col, text_col, index.least_documents if index else least_documents)


def delete_documents(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index without the lines of ``docs``, which must be as they were when inserted."""
    return _changed(index, docs, -1, id_col, text_col, index.least_documents)


def _filter_test(index: LineIndex):
    """A test that all repeated lines pass, or None if the filters are too large to be sent to the tasks."""
    size = index.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
    if size > FILTER_BYTES:
        return None
    shared = index.filters.sparkSession.sparkContext.broadcast(
        {r["shard"]: (r["filter"], r["layers"]) for r in index.filters.collect()})
    opened: dict[int, CuckooFilter] = {}

    def test(halves: np.ndarray) -> np.ndarray:
        passed = np.zeros(len(halves), dtype=np.bool_)
        shards = (halves[:, 1] % np.uint64(SHARDS)).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(SHARDS + 1)).tolist()
        for shard, (raw, layers) in shared.value.items():
            rows = order[cuts[shard] : cuts[shard + 1]]
            if shard not in opened:
                opened[shard] = CuckooFilter.from_bytes(raw, layers)
            passed[rows] = opened[shard].contains(halves[rows, 0])
        return passed

    return test


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, dropped = [], [], []
        for text, lines in zip(batch["text"], batch["lines"], strict=True):
            own = (text.as_py() or "").split("\n")
            drop = set(lines.as_py() or ())
            kept = [line for line in own if _line_hash(line) not in drop] if drop else own
            texts.append("\n".join(kept))
            sizes.append(len(own))
            dropped.append(len(own) - len(kept))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()),
                                          pa.array(texts, pa.string())], ["id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text``.

    Lines are compared without outer white space and with A-Z in lower case.  Those of at
    least ``LEAST_CHARACTERS`` characters that the index has as repeated are dropped, except
    from the indexed document with the largest id.

    An empty or NULL text is one empty line.  Rows without an id keep all lines.  Repeated rows
    give repeated results, other columns are ignored, and an empty table gives an empty result.
    """
    found = _lines_of(docs, id_col, text_col, _filter_test(index)).distinct().join(
        index.repeated.select("line", "last"), "line").where("id != last")
    drops = stage(found.groupBy("id").agg(F.collect_list("line").alias("lines")), "dropped-lines")
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.join(drops, "id", "left").mapInArrow(
        _without_lines, f"id {kind}, n_lines bigint, n_dropped bigint, text string").withColumnRenamed("id", id_col)
