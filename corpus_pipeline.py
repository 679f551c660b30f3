"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Texts are never truncated, other columns pass through regardless of their names and values, and
empty input produces empty output.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, size

from driftgauge.llm import bpe
from driftgauge.llm.decontamination import drop_contaminated
from driftgauge.llm.near_duplicates import drop_near_duplicates
from driftgauge.llm.quality import drop_low_quality
from driftgauge.llm.queries import (
    load_default_ranks,
    train_quality_classifier,
    read_table,
)
from driftgauge.llm.repeats import strip_repeats_from_text
from driftgauge.session import session_builder
from driftgauge.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null and empty texts are scored like any other. A score of exactly 0.5 passes, and all documents
    pass if none is labelled. Each row is scored on its own text, regardless of its id.
    """
    return drop_low_quality(docs, train_quality_classifier(spark, docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (at least 80% similarity on five-word shingles).

    Documents with no words or a null id are kept. Rows with the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and update ``n_chars`` if present.

    Documents whose entire text is removed are dropped. Null and empty texts, and rows with a null id,
    are left unchanged. Rows with the same id are not deduplicated against each other.
    """
    deduplicated_df = strip_repeats_from_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Existing columns with those names are overwritten. No rows are dropped, and null or empty texts have no tokens.
    """
    return bpe.encode_and_verify(docs, load_default_ranks()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's result is written as Parquet to a new subdirectory of ``output`` and read back for
    the next stage. ``output`` defaults to a scratch directory on shared storage.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "source",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder that gets a new subfolder for each stage"
    )
    arguments = parser.parse_args()
    run_pipeline(
        session_builder("corpus-pipeline").getOrCreate(),
        arguments.source,
        arguments.output,
    )
