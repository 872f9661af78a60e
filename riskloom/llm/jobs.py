"""Ready-made corpus jobs: ``(spark, data_dir) -> DataFrame``, one row per document or page.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``benchmark.parquet`` (item_id, text), ``pages.parquet`` (page_id, url, html),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (archives, contamination, filter_audit, language, mixing, near_duplicates, privacy, quality,
                          repeated_text, sharding, tokens, whitening)
from riskloom.llm.staging import new_folder

#: Weights of the sources in a mix, repeated over their names in order.
WEIGHTS = [5, 2, 1]
#: Bytes of text in a shard.
SHARD_BYTES = 64 << 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they rest on."""
    return quality.judge_quality(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reasons")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized, drawn = mixing.mix_sources(_documents(spark, data_dir), WEIGHTS)
    taken = drawn.groupBy("doc_id").agg(F.sum("taken").alias("taken"))
    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that was not learned from, for measuring accuracy.
    """
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), docs.where("NOT held_out"))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it is."""
    found = privacy.find_personal_data(_documents(spark, data_dir))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(privacy.spans_text(F.col("base")), 256).alias("base_sha256"),
                        privacy.spans_text(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its size in bytes."""
    docs = _documents(spark, data_dir).select("doc_id", F.octet_length("text").alias("text_bytes"))
    return sharding.assign_shards(docs, ["doc_id"], F.col("text_bytes"), SHARD_BYTES).select("doc_id", "row_bytes", "shard")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read these back, and list their records."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = new_folder(spark, "archives")
    archives.write_archives(pages, path, archives.train_dictionary(pages))
    return archives.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat passages of benchmark items, and the items."""
    found = contamination.find_contamination(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.group_near_duplicates(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are removed."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return repeated_text.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many byte-pair tokens each document has, with digests of its ids and of the text they decode to."""
    encoded = _documents(spark, data_dir).select("doc_id", tokens.encode_text(F.col("text")).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(tokens.decode_ids(F.col("ids")), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, at each step of every order of them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit_filters(filter_audit.failure_cells(_documents(spark, data_dir), labels))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
