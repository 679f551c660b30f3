"""Queries that run each operator on the full tables in a folder and return a compact, auditable result.

The folder contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables as ``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    unhex,
)

from driftgauge.llm import bpe
from driftgauge.llm.attention import AttentionNetwork
from driftgauge.llm.decontamination import find_contamination
from driftgauge.llm.frames import total_span_length
from driftgauge.llm.language_id import fit_profiles, identify_languages
from driftgauge.llm.language_model import fit_language_model, score_documents
from driftgauge.llm.licenses import scan_licenses
from driftgauge.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from driftgauge.llm.neighbours import build_index, nearest_neighbours
from driftgauge.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from driftgauge.llm.repeats import remove_repeats
from driftgauge.llm.sharding import assign_shards, equal_value_links
from driftgauge.sources.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
BASE_PHRASES = ("mit license", "apache license", "general public license")
QUERY_ID_STEP = 50


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> AttentionNetwork:
    """Train the quality classifier, excluding the labels of the held-out third of the documents."""
    return fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~_in_fold(1, 3))
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return bpe.encode_and_decode(
        read_table(spark, folder, "documents"), load_default_ranks(tokenizer_dir)
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the one to keep in each group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )
    return groups.drop("text_hash").withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and reuse score, and the positions of its ``BASE_PHRASES`` matches."""

    def format_labels(mentions: Column) -> Column:
        return array_join(sort_array(array_distinct(flatten(mentions.labels))), ",")

    base_mentions = F.filter(
        "mentions", lambda mention: mention.phrase.isin(*BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_mentions).cast("bigint").alias("n_base"),
        array_min(base_mentions.word).alias("first_word"),
        array_max(base_mentions.word).alias("last_word"),
        format_labels(base_mentions).alias("base_labels"),
        format_labels(col("mentions")).alias("labels"),
        col("reuse_score").alias("score"),
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50 or more bytes that occur in an earlier one, and hash the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        (octet_length("kept") + total_span_length("removed")).alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts where capacity allows."""
    text = coalesce("text", lit(""))
    docs = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (octet_length(text).cast("bigint") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    assigned = assign_shards(
        docs.drop("digest"), equal_value_links(docs, col("digest")), shards=16
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out from training."""
    docs = read_table(spark, folder, "documents")
    score = col("quality_score")
    return score_quality(docs, train_quality_classifier(spark, docs, folder)).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under the Bloom filter and exact unigram models, holding out 10%."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 10)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of each document covered by benchmark 10-grams, and hash the ids of the matching items."""
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, among all vectors, of each one whose id is a multiple of ``QUERY_ID_STEP``."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0),
        k=5,
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id gives null, so the row is in neither split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
