"""Each operator applied to the whole ``documents`` table of a data folder: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    lexical_search,
    lm_scoring,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from stowage.llm.common import documents, tokenizer_file


def _fold(folds: int) -> Column:
    """A document's fold by its id; fold 1 is held out from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rules and host verdicts: which documents to keep, with the counts behind it."""
    return quality_rules.judge_documents(documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all texts, decode the ids again, and give digests of both."""
    return byte_bpe.round_trip_digests(documents(spark, data_dir))


def subword_lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text, learned from four of five documents."""
    docs = documents(spark, data_dir).withColumn("learn", _fold(5) != 1)
    scored = lm_scoring.score_documents(docs, "learn", tokenizer_file(lm_scoring.PIECE_FILE))
    return scored.select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from two of three documents."""
    docs = documents(spark, data_dir)
    model = language_id.fit(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_id.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's section in its language."""
    docs = documents(spark, data_dir)
    model = quality_classifier.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_classifier.judge_documents(docs, model, host_col="source", path_col="lang")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text holds e-mail and IP addresses, card and phone numbers."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(number(k) for k in pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after a reproducible shuffle."""
    return sharding.shard_documents(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test material."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return lexical_search.search(lexical_search.build_index(documents(spark, data_dir)), items)
