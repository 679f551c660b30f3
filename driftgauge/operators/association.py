"""Pairwise contingency tables of categorical variables, and the association measures derived from them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, sqrt, try_divide

from driftgauge.functions.values import as_category, as_text
from driftgauge.operators.drift import FREQUENCY_COLUMNS

PAIR_COLUMNS = ("variable_a", "variable_b")


def joint_counts(sides: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return ``*PAIR_COLUMNS, category_a, category_b, freq_latest, freq_previous`` per variable pair, in name order.

    Exploding would turn each row into one per pair of variables. Instead, each Arrow batch is
    dictionary-encoded and counted with vectorized operations, and only the partial counts are aggregated.
    """
    names = sorted(variables)

    def count_category_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            on_latest = batch.column(0).to_numpy(zero_copy_only=False)
            encoded = [values.dictionary_encode() for values in batch.columns[1:]]
            cardinalities = [len(column.dictionary) for column in encoded]
            offsets = np.cumsum([0, *cardinalities])
            categories = pa.concat_arrays([column.dictionary for column in encoded])
            category_variables = pa.array(names).take(
                np.repeat(np.arange(len(names)), cardinalities)
            )
            codes = np.stack(
                [
                    column.indices.to_numpy() + offset
                    for column, offset in zip(encoded, offsets)
                ]
            )
            for slot in range(len(names) - 1):
                shape = cardinalities[slot], 2, len(categories)
                row_offsets = ((codes[slot] - offsets[slot]) * 2 + on_latest) * len(
                    categories
                )
                counts = np.bincount(
                    (row_offsets + codes[slot + 1 :]).ravel(), minlength=np.prod(shape)
                ).reshape(shape)
                codes_a, codes_b = counts.sum(axis=1).nonzero()
                yield pa.record_batch(
                    {
                        "variable_a": category_variables.take(codes_a + offsets[slot]),
                        "variable_b": category_variables.take(codes_b),
                        "category_a": categories.take(codes_a + offsets[slot]),
                        "category_b": categories.take(codes_b),
                        "freq_latest": counts[codes_a, 1, codes_b],
                        "freq_previous": counts[codes_a, 0, codes_b],
                    }
                )

    columns = [
        as_category(as_text(sides.schema[name])).alias(f"slot_{slot}")
        for slot, name in enumerate(names)
    ]
    partial_counts = (
        sides.filter(lit(len(names) > 1))
        .select("on_latest", *columns)
        .mapInArrow(
            count_category_pairs,
            "variable_a string, variable_b string, category_a string, category_b string, "
            "freq_latest bigint, freq_previous bigint",
        )
    )
    return partial_counts.groupBy(*PAIR_COLUMNS, "category_a", "category_b").agg(
        *[F.sum(name).alias(name) for name in FREQUENCY_COLUMNS]
    )


def association_shift(counts: DataFrame) -> DataFrame:
    """Compute the association measures of each variable pair from the output of ``joint_counts``.

    Returns ``*PAIR_COLUMNS, v_previous, v_latest`` (Cramér's V) and ``joint_shift`` (total variation distance).
    """
    marginal_totals = {}
    for side in ("previous", "latest"):
        for margin, category_cols in (
            ("all", []),
            ("a", ["category_a"]),
            ("b", ["category_b"]),
        ):
            marginal_totals[f"{side}_{margin}"] = F.sum(f"freq_{side}").over(
                Window.partitionBy(*PAIR_COLUMNS, *category_cols)
            )

    def fraction(side: str, margin: str) -> Column:
        return try_divide(f"freq_{side}", f"{side}_{margin}")

    def cramers_v(side: str) -> Column:
        # The fractions of a margin sum to 1 per observed category, so their total is the number of categories.
        min_cardinality = F.round(
            least(F.sum(fraction(side, "a")), F.sum(fraction(side, "b")))
        )
        phi_squared = greatest(
            F.sum(fraction(side, "a") * fraction(side, "b")) - 1, lit(0.0)
        )
        return sqrt(try_divide(phi_squared, min_cardinality - 1)).alias(f"v_{side}")

    joint_shift = (
        F.sum(F.abs(fraction("latest", "all") - fraction("previous", "all"))) / 2
    )
    return (
        counts.repartition(*PAIR_COLUMNS)
        .withColumns(marginal_totals)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            cramers_v("previous"), cramers_v("latest"), joint_shift.alias("joint_shift")
        )
    )
