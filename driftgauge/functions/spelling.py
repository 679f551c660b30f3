"""Text normalisation for matching spelling variants of a category."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_text(text: str | Column) -> Column:
    """Normalise text to Unicode NFC, lowercase it, and collapse and trim whitespace.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct values
    rather than to every row.
    """

    @pandas_udf("string")
    def to_lowercase_nfc(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFC", value).lower(),
            na_action="ignore",
        )

    return trim(regexp_replace(to_lowercase_nfc(text), r"[ \t\r\n]+", " "))
