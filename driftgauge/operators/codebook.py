"""Encode categorical values as one- or two-byte codes to reduce shuffle size."""

import json
import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit

from driftgauge.functions.values import sql_array, text_sql

_ONE_BYTE, _TWO_BYTES = 2**7, 2**15


@dataclass(frozen=True)
class Codebook:
    """Perfect hash encoding: a value's code is its CRC32 modulo a per-variable number chosen to avoid collisions.

    Encoding needs no lookup and is lossless as long as every value was known when the codebook was built.
    """

    moduli: dict[str, int]
    texts: dict[str, dict[int, str]]

    @classmethod
    def of(cls, values_by_variable: Mapping[str, Collection[str]]) -> "Codebook | None":
        """Build a codebook from each variable's values, or return None if no collision-free codes fit in two bytes."""
        moduli, decode_maps = {}, {}
        for variable, values in values_by_variable.items():
            checksums = {value: zlib.crc32(value.encode()) for value in values}
            for modulus in range(max(len(values), 1), _TWO_BYTES + 1):
                value_by_code = {
                    checksum % modulus: value for value, checksum in checksums.items()
                }
                if len(value_by_code) == len(values):
                    moduli[variable], decode_maps[variable] = modulus, value_by_code
                    break
            else:
                return None
        return cls(moduli, decode_maps)

    def encode(self, df: DataFrame, variables: Sequence[str]) -> Column:
        """Encode each row's values as an array of codes in slot order, preserving nulls."""
        code_type = (
            "tinyint"
            if all(self.moduli[name] <= _ONE_BYTE for name in variables)
            else "smallint"
        )
        code_exprs = [
            f"{code_type}(crc32({text_sql(df.schema[name])}) % {self.moduli[name]})"
            for name in variables
        ]
        return sql_array(code_exprs, code_type)

    def decode(self, code_column: str) -> Column:
        """Decode ``code_column`` to its string value using the mapping for the row's ``variable``."""
        decode_maps = from_json(
            lit(json.dumps(self.texts)), "map<string, map<string, string>>"
        )
        return decode_maps[col("variable")][col(code_column).cast("string")]
