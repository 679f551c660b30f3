"""Join utilities that handle skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from driftgauge.functions.values import column, sql_array
from driftgauge.sources.scratch import materialize, materialize_and_release

BROADCAST_BYTES = 64 * 2**20
"""Maximum estimated size of a DataFrame that can be broadcast."""

MAX_HOT_KEYS = 10_000
"""A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of all rows, so this also bounds the number of hot keys."""

MAX_ROWS_PER_KEY = 10_000
"""Maximum rows per key that can be shuffled to one task without pre-aggregation."""

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_BYTES_PER_FIELD = 16

# Each Bloom filter block is one row of 64-bit words. About ten bits per key give a 2% false positive rate.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 100
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK + 2 * _BYTES_PER_FIELD


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and estimated in-memory size in bytes, or upper bounds on both."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES


def measure_frame(frame: DataFrame, max_rows: int | None = None) -> SizedFrame:
    """Checkpoint the DataFrame, count its rows and estimate its size.

    This is skipped if ``max_rows`` and a fixed-width schema already show that it is small enough to broadcast.
    """
    if max_rows is not None and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in frame.schema
    ):
        upper_bound = SizedFrame(
            frame, max_rows, max_rows * _BYTES_PER_FIELD * len(frame.columns)
        )
        if upper_bound.is_small:
            return upper_bound
    materialized_df = materialize(frame)
    row_size = lit(_BYTES_PER_FIELD * len(materialized_df.columns)).cast("bigint")
    for field in materialized_df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_size += coalesce(
                octet_length(column(field.name).cast("string")), lit(0)
            )
    row_count, size_bytes = materialized_df.agg(count("*"), F.sum(row_size)).first()
    return SizedFrame(materialized_df, row_count, size_bytes or 0)


def lookup_join(
    df: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df``, whose keys may be skewed, to a lookup table with one row per key.

    A small lookup table is broadcast in full. Otherwise only its hot-key entries are broadcast, so rows
    with hot keys avoid a shuffle, and the remaining evenly distributed rows use a sort-merge join.
    """
    keys = list(keys)
    if lookup.is_small:
        return df.join(broadcast(lookup.frame), keys, how)
    key_counts_df = df.groupBy(keys).agg(count("*").alias("key_rows"))
    hot_keys_df = materialize_and_release(
        key_counts_df.filter(col("key_rows") * MAX_HOT_KEYS > df.count()).select(keys)
    )
    if hot_keys_df.isEmpty():
        return df.join(lookup.frame.hint("merge"), keys, how)
    hot_keys_df = broadcast(hot_keys_df)
    hot_lookup_df = broadcast(lookup.frame.join(hot_keys_df, keys, "left_semi"))
    skewed_df = join_null_safe(df, hot_keys_df, keys, "left_semi").join(
        hot_lookup_df, keys, how
    )
    non_skewed_df = join_null_safe(df, hot_keys_df, keys, "left_anti").join(
        lookup.frame.hint("merge"), keys, how
    )
    return skewed_df.unionByName(non_skewed_df)


def bloom_prefilter(
    df: DataFrame, build_side: SizedFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Filter ``df`` to the rows that may have a match in ``build_side``, without shuffling ``df``.

    ``keys`` maps columns of ``df`` to those of ``build_side``, which are broadcast as a Bloom filter of at most
    ``BROADCAST_BYTES``. A saturated filter passes more false positives to the downstream join but never drops a match.
    """
    num_blocks = max(
        1, min(build_side.rows // _KEYS_PER_BLOCK, BROADCAST_BYTES // _BYTES_PER_BLOCK)
    )
    positions_df = build_side.frame.select(
        *_bloom_position([column(name) for name in keys.values()], num_blocks)
    )
    words = sql_array(
        [f"bit_or(if(word = {index}, bits, 0))" for index in range(_WORDS_PER_BLOCK)],
        "bigint",
    )
    bloom_df = materialize(
        positions_df.groupBy(col("block").alias("filter_block")).agg(
            words.alias("filter_words")
        )
    )

    # Cast to the build-side types, since equal values of different types can hash differently.
    cast_keys = [
        column(probe_key).try_cast(build_side.frame.schema[build_key].dataType)
        for probe_key, build_key in keys.items()
    ]
    block_index, word_index, bitmask = _bloom_position(cast_keys, num_blocks)
    might_contain = (block_index == col("filter_block")) & (
        get("filter_words", word_index).bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows that are safe to shuffle by ``keys`` and rows with skewed keys (None if there are none).

    A key, including null, is skewed if its row count exceeds ``MAX_ROWS_PER_KEY`` or its own
    ``max_rows`` limit. Skew detection reads and shuffles only the key columns.
    """
    key = struct(*keys)
    row_limit = least(lit(max_rows), lit(MAX_ROWS_PER_KEY))
    skew_flags_df = df.groupBy(*keys).agg(
        key.alias("key"), (count("*") > row_limit).alias("crowded")
    )
    skewed_keys = measure_frame(
        skew_flags_df.filter("crowded").select("key", "crowded")
    )
    if not skewed_keys.rows:
        return df, None
    flagged_df = lookup_join(
        df.withColumn("key", key), skewed_keys, ["key"], "left"
    ).drop("key")
    return flagged_df.filter(col("crowded").isNull()).drop(
        "crowded"
    ), flagged_df.filter("crowded").drop("crowded")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The output key columns come from ``left_df``."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _bloom_position(
    key: Sequence[Column], num_blocks: int
) -> tuple[Column, Column, Column]:
    """Hash a key to its Bloom filter ``block``, the ``word`` within that block, and a mask of up to four ``bits``."""
    key_hash = xxhash64(*key)

    def slice_hash(offset: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, offset) % modulus).cast("int")

    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), slice_hash(offset, 64))
        for offset in (0, 6, 12, 18)
    ]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return (
        slice_hash(32, num_blocks).alias("block"),
        slice_hash(24, _WORDS_PER_BLOCK).alias("word"),
        bitmask.alias("bits"),
    )
