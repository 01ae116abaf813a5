"""From raw documents to training shards: five stages, each on what the one before has kept.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents``.  Each stage is
written to the shared folder and read again, so a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import decontamination, languages, mixing, near_duplicates, queries, sharding
from txnguard.llm.tables import free_name, small, stage
from txnguard.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.4
SIMILARITY_PERCENT = 80
MIX_SHARE = 0.9
BROADCAST_ROWS = 2_000_000


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, such as NULL texts and texts without letters."""
    predicted = languages.identify_languages(docs, languages.fit_language_model(docs))
    sure = (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return predicted.where(sure).select(*docs.columns)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, and the name of its column.

    Ids may be missing or repeated.  The rows are staged, as the key must be the same each time they are read.
    """
    key = free_name(docs, "row")
    return stage(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def _without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` without the keys in ``dropped``, and without the key."""
    return rows.join(small(stage(dropped, "dropped"), BROADCAST_ROWS), key, "left_anti").drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest ``doc_id``.

    A row without a ``doc_id`` stays only if its whole group has none.  Texts without words are all kept.
    """
    rows, key = _keyed(docs)
    found = near_duplicates.near_duplicates(rows, key, similarity_percent=SIMILARITY_PERCENT)
    groups = stage(found.select(key, F.col("component_id").alias("group")).join(
        rows.select(key, F.col("doc_id").alias("name")), key), "groups")
    order = F.struct(F.col("name").isNull().alias("unnamed"), "name", key)
    stays = groups.groupBy("group").agg(F.min(order)[key].alias(key))
    return _without(rows, groups.join(stays, key, "left_anti").select(key), key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows whose text holds benchmark passages, whatever their ``doc_id``; NULL texts are kept."""
    rows, key = _keyed(docs)
    found = decontamination.find_contamination(rows, read_table(spark, data_dir, "benchmark"), id_col=key)
    return _without(rows, found.where("contaminated").select(key), key)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources come close to their weights.

    Each document is used once at most.  Documents without a language keep their share of the corpus.
    """
    return mixing.mix_sources(docs, queries.tree_levels(), [queries.DOMAIN_WEIGHTS, queries.LANGUAGE_WEIGHTS, {}],
                              budget_share=MIX_SHARE, max_epochs=1).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's training shard; rows with one ``doc_id``, or with none, share a shard."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), (1.0,) * sharding.SHARDS))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are left for training, with their shard."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
