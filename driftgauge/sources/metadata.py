"""Transfer metadata (commits, schemas, settings) between DataFrames and the driver.

Metadata size is independent of the customer count. A row limit is enforced in both directions, so
passing the wrong table raises a clear error instead of exhausting driver memory.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 2_000_000


def collect_metadata(frame: DataFrame) -> list[Row]:
    """Collect a small DataFrame to the driver. Raises instead of truncating if it exceeds the row limit."""
    return _validate_row_count(frame.take(MAX_METADATA_ROWS + 1))


def metadata_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a size-checked DataFrame that is safe to broadcast. Reading it does not start a Python worker."""
    rows = _validate_row_count(list(rows))
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _validate_row_count(rows: list) -> list:
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(
            f"Expected metadata, but found more than {MAX_METADATA_ROWS:,} rows."
        )
    return rows
