"""End-to-end pipeline tests: each stage removes its injected defects and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from driftgauge.llm import bpe
from driftgauge.llm.queries import load_default_ranks
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, mutate_text, generate_text


def write_tables(spark, data_dir, rows, labels, items) -> str:
    docs = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_every_stage_takes_effect(spark, tmp_path):
    clean = {doc_id: generate_text(120, doc_id) for doc_id in range(40)}
    # The low-quality text is synthetic.
    low_quality = {
        doc_id: generate_text(120, doc_id).upper().replace(" ", "!! ")
        for doc_id in range(40, 60)
    }
    injected = {
        100: clean[1],
        101: mutate_text(clean[2], 1, 0),
        102: f"{generate_text(60, 102)} <{clean[3][100:500]}> {generate_text(60, 103)}",
        103: f"{generate_text(60, 104)} {generate_text(12, 999)} {generate_text(60, 105)}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(5, 55)]
    data_dir = write_tables(
        spark,
        tmp_path,
        (clean | low_quality | injected).items(),
        labels,
        [(1, generate_text(30, 999))],
    )
    result_df = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path / "stages"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_ids = [
        {row.doc_id for row in df.collect()} - clean.keys() for df in stage_dfs
    ]
    assert remaining_ids == [{100, 101, 102, 103}, {102, 103}, {102, 103}, {102}]
    assert all(
        df.schema == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        for df in stage_dfs
    )

    rows = bpe.decode(result_df, load_default_ranks()).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == clean | {
        102: f"{generate_text(60, 102)} <> {generate_text(60, 103)}"
    }
    assert all(
        row.round_trips
        and (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in rows
    )


@pytest.mark.parametrize(
    "rows, left",
    [([], 0), (EDGE_CASE_ROWS, len(EDGE_CASE_ROWS) - 4)],
    ids=["empty", "odd"],
)
def test_only_duplicates_are_dropped_without_labels_or_benchmark(
    spark, tmp_path, rows, left
):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path, rows, [], [])
        ).count()
        == left
    )
