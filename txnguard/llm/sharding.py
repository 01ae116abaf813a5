"""Weighted rendezvous hashing of records over shards.

Every shard draws a number for a record's key, scaled by the shard's weight, and the
highest number wins.  The key and the shards alone decide, so a record keeps its shard
when other records come or go, and a new shard takes records only for itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
SLOT_BUCKETS = 1024


def _draw(key: Column, shard: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key, from 0; a shard receives rows in proportion to its weight.

    Rows with a NULL key all go to the same shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = [_draw(key, i, w) for i, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                  weights: Sequence[float] = (1.0,) * SHARDS, slot_buckets: int = SLOT_BUCKETS) -> DataFrame:
    """One row per record: key, ``size`` and ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 length plus 16 bytes, with 0 for a NULL text.  ``slot``
    numbers the records of a shard without gaps from 0, and ``grown_shard`` is the shard
    after one more of weight 1 is added.  Repeated rows keep a slot each.  Other columns
    are ignored, and an empty table gives an empty result.

    Slots need no task that holds a whole shard: keys fall into ``slot_buckets`` buckets,
    which are numbered on their own and moved up by the counts of the buckets before them.
    """
    key = F.col(key_col)
    shard = shard_of(key, weights).alias("shard")
    bucket = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(slot_buckets)).cast("int").alias("bucket")
    rows = docs.select(
        key.alias("key"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"), shard, bucket,
        shard_of(key, [*weights, 1.0]).alias("grown_shard"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.select(shard, bucket).groupBy("shard", "bucket").count()
    # at most one row for each shard and bucket, whatever the number of records
    before = F.broadcast(counts.select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "bucket").orderBy("key", "text_crc32")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1).join(before, ["shard", "bucket"])
    return numbered.select(F.col("key").alias(key_col), "size", "text_crc32", "shard",
                           (F.col("before") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, key_col: str = "doc_id",
                 weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Write whole records as Parquet, one folder ``shard=N`` for each shard."""
    docs.withColumn("shard", shard_of(F.col(key_col), weights)).write.partitionBy("shard").parquet(path)
