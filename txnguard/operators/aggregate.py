"""Passes over blocks of rows for iterative fits, and sums of their model-sized statistics.

Iterative fits (k-means, mixture EM, autoencoder epochs) read the same rows up to hundreds of
times.  ``row_blocks`` packs the rows of each partition into NumPy matrices once and keeps these, so
a pass neither plans a query nor converts single values.  Each partition computes sufficient
statistics or parameter updates; ``sum_vectors`` adds them on the executors, and one vector
reaches the driver.

A single pass over other columns is a ``mapInArrow`` step instead.  ``tree_sum`` shuffles its partial
vectors into ``GROUPS`` groups that add their rows on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: The flag of a block (False without a flag column) and its rows.
Block = tuple[bool, np.ndarray]

GROUPS = 16
VECTOR_SCHEMA = "v binary"
_PA_SCHEMA = pa.schema([("v", pa.binary())])
_PACKED = pa.schema([("flag", pa.bool_()), ("width", pa.int32()), ("cells", pa.binary())])


def vector_batch(vec: np.ndarray) -> pa.RecordBatch:
    """One row with the bytes of ``vec`` as doubles: a model's many values travel as one field."""
    return pa.RecordBatch.from_arrays([pa.array([vec.astype("<f8").tobytes()], type=pa.binary())], schema=_PA_SCHEMA)


def vector_of(value: bytes) -> np.ndarray:
    return np.frombuffer(value, dtype="<f8")


def matrix_from_arrow(column: pa.Array, d: int, dtype=np.float64) -> np.ndarray:
    """Rows of a list<double> Arrow column as an (n, d) NumPy matrix."""
    if len(column) == 0:
        return np.zeros((0, d), dtype=dtype)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype, copy=False).reshape(-1, d)


def row_blocks(df: DataFrame, features: str, flag: str | None = None, dtype: str = "<f8",
               most: int | None = None) -> RDD[Block]:
    """The rows of an array column as matrices, in order and in the partitions of ``df``; to be unpersisted.

    With a boolean column ``flag``, each block holds only rows of one value.  Blocks have ``most`` rows at
    most, as those of several megabytes take longer to reach Python.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            column = b.column(features)
            x = matrix_from_arrow(column, len(column[0]), np.dtype(dtype))
            flags = b.column(flag).to_numpy(zero_copy_only=False).astype(bool) if flag else np.zeros(len(x), bool)
            for value in (True, False):
                chosen = x[flags == value]
                size = most or max(len(chosen), 1)
                for first in range(0, len(chosen), size):
                    rows = chosen[first:first + size]
                    yield pa.RecordBatch.from_arrays([pa.array([value]), pa.array([x.shape[1]], pa.int32()),
                                                      pa.array([rows.tobytes()], pa.binary())], schema=_PACKED)

    def unpack(row) -> Block:
        return row["flag"], np.frombuffer(row["cells"], dtype=dtype).reshape(-1, row["width"])

    packed = df.select(features, *([flag] if flag else [])).mapInArrow(pack, "flag boolean, width int, cells binary")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def sum_vectors(blocks: RDD[Block], fn: Callable[[int, Iterator[Block]], np.ndarray]) -> np.ndarray:
    """Element-wise sum of the vectors that ``fn`` returns for each partition's number and blocks."""
    partials = blocks.mapPartitionsWithIndex(lambda part, rows: [(0, fn(part, rows))])
    return partials.reduceByKey(np.add, numPartitions=1).values().first()


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc = None
    for b in batches:
        col = b.column(0)
        for i in range(len(col)):
            v = vector_of(col[i].as_buffer())
            acc = v if acc is None else acc + v
    if acc is not None:
        yield vector_batch(acc)


def tree_sum(partials: DataFrame) -> np.ndarray | None:
    """Element-wise sum of the ``v`` vectors of ``partials`` (one or more rows per partition)."""
    rows = partials.repartition(GROUPS).mapInArrow(_sum_rows, VECTOR_SCHEMA).collect()
    if not rows:
        return None
    return np.sum([vector_of(r["v"]) for r in rows], axis=0)


def map_partitions_to_vectors(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    return df.mapInArrow(fn, VECTOR_SCHEMA)
