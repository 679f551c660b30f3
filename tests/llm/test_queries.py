"""Tests that every query preserves its output schema when all input tables are empty."""

import pytest
from pyspark.sql.types import StructType

from driftgauge.llm import queries

INPUT_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

OUTPUT_SCHEMAS = {
    "token_round_trip": "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    "near_duplicates": "doc_id long, n_shingles long, component_id long, kept boolean",
    "license_report": "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double",
    "repeated_spans": "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    "balanced_shards": "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    "quality_scores": "doc_id long, held_out boolean, score double, predicted int",
    "language_model_scores": "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double",
    "benchmark_overlap": "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
    "contaminated boolean",
    "document_languages": "doc_id long, held_out boolean, lang_pred string, score double",
    "embedding_neighbours": "query_id long, rank int, vec_id long, score double",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", OUTPUT_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_tables, name):
    result_df = getattr(queries, name)(spark, empty_tables)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(OUTPUT_SCHEMAS[name]).simpleString()
    )
    assert result_df.collect() == []
