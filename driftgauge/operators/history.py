"""Key-based upserts for history tables."""

from pyspark.sql import DataFrame


def upsert_by_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Drop the existing rows that match ``keys_df`` and append the batch.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    return existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        batch_df, allowMissingColumns=True
    )
