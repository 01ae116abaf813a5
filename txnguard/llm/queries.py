"""The text operators with production settings, applied to whole tables.

Each function takes the session and the folder of the tables.  It runs one operator over
its whole table and returns one row per document, with digests in place of long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (chat, decontamination, languages, mixing, near_duplicates, perplexity, pii, quality, repeated_lines,
               resampling, sharding, suffix_tree)

#: Sources that belong to one domain of the mix; all others are in the domain "curated".
CRAWLED_SOURCES = ("src0",)
DOMAIN_WEIGHTS = {"crawl": 0.3, "curated": 0.7}
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key's text, modulo ``folds``, is ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in 13-word windows of benchmark items."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict formats, and all spans as text."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.find_pii(docs, pii.fit_pii_model(docs))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])

    def number(kind: str) -> Column:
        return (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in pii.STRICT), F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that has not seen the documents of fold 0 of 5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure counts of every document, and whether rules and perplexity keep it."""
    docs = read_table(spark, data_dir, "documents")
    return perplexity.apply_quality_rules(docs, perplexity.fit_ngram_model(docs))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document among 40 equal shards, and its shard among 41."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tree_levels() -> list[Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawl").otherwise("curated")
    return [domain, F.col("lang"), F.col("source")]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix as large as the corpus: a row for each time a document is used."""
    domain, lang, source = tree_levels()
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), [domain, lang, source],
                             [DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, {}])
    return mix.select("doc_id", domain.alias("domain"), "lang", "source", "epoch",
                      mixing.count_tokens(F.col("text")).alias("n_tokens"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learnt from the documents outside fold 0 of 10."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    model, vocabulary = suffix_tree.fit_language_model(docs.where(~held_out))
    return suffix_tree.score_texts(docs, model, vocabulary).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), similarity_percent=85)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that has not seen the documents of fold 1 of 3."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = languages.fit_language_model(docs.where(~held_out))
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = repeated_lines.drop_repeated_lines(docs, repeated_lines.insert_documents(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents of 20 words or more that is drawn to resemble the benchmark's texts."""
    return resampling.importance_resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
