"""Shared helpers for applying operators to a DataFrame of documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from driftgauge.llm.texts import text_blocks
from driftgauge.operators.joins import lookup_join, measure_frame

_ROWS_PER_BATCH = 10_000


def text_bytes() -> Column:
    return col("text").cast("binary").alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def map_texts(
    func: Callable[[list[bytes]], pa.Array], return_type: pa.DataType
) -> Column:
    """Compute one value per document by applying ``func`` to blocks of whole UTF-8 texts. Null is treated as empty."""

    @arrow_udf(from_arrow_type(return_type))
    def process_blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from map(func, text_blocks(column))

    return process_blocks(text_bytes())


def with_text_fields(
    docs: DataFrame, func: Callable[[list[bytes]], dict], schema: pa.Schema
) -> DataFrame:
    """Add the ``schema`` columns, computed from the text in one pass. Existing columns of those names are replaced."""
    struct_col = map_texts(
        lambda texts: pa.record_batch(func(texts), schema).to_struct_array(),
        pa.struct(schema),
    )
    return docs.withColumns({name: struct_col[name] for name in schema.names})


def join_findings(docs: DataFrame, findings: DataFrame, column_name: str) -> DataFrame:
    """Left-join ``column_name`` from ``findings``, which must have at most one row per ``doc_id, text_hash``.

    Unmatched documents get null. An existing column of that name is replaced.
    """
    join_key = unique_column_name(docs, "document")
    lookup = measure_frame(
        findings.select(struct("doc_id", "text_hash").alias(join_key), column_name)
    )
    keyed_docs = docs.drop(column_name).withColumn(
        join_key, struct("doc_id", text_hash())
    )
    return lookup_join(keyed_docs, lookup, [join_key], "left").drop(join_key)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    return_type: pa.StructType,
) -> DataFrame:
    """Flat-map each group through ``func``. Rows are passed without their key columns and must not contain nulls.

    Unlike ``applyInArrow``, this has no per-group overhead, so it suits millions of tiny groups. The
    caller must ensure that every group fits in memory.
    """

    def iter_keyed_rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
        columns = [
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        ]
        return zip(zip(*columns[: len(keys)]), zip(*columns[len(keys) :]))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(iter_keyed_rows, batches)), key=itemgetter(0)
        )
        results = chain.from_iterable(
            func([values for _, values in group]) for _, group in groups
        )
        for rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, return_type))

    sorted_df = (
        df.select(*keys, *df.drop(*keys).columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return sorted_df.mapInArrow(process_partition, from_arrow_type(return_type))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` intervals into a sorted ``spans`` array per ``doc_id, text_hash``."""
    doc_keys = ["doc_id", "text_hash"]
    window = Window.partitionBy(doc_keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*doc_keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*doc_keys, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(doc_keys)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of non-overlapping spans, or 0 if the array is null."""
    return zeroifnull(
        aggregate(
            spans_col,
            lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
