"""Join and union helpers, mainly for joining a large, skewed table to a uniquely keyed lookup table of unknown size."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from lumagrade.runtime import get_conf_bytes, collect_at_most, task_count

_MIN_HOT_KEY_ROWS = 256
# Use several salt buckets per task's share of rows, because hash partitioning assigns buckets to tasks unevenly.
_SALT_FACTOR = 4
# Bloom filter size in 64-bit words: at most 32 MB, with a false positive rate of about 7% at twenty million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow DataFrame's measured size is within the session's broadcast threshold.

    Spark's own estimate is based on file size, which is misleading for a few columns stored alongside images.
    """
    total_bytes = df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()[0]
    return (total_bytes or 0) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(field.name))
    if not isinstance(field.dataType, AtomicType):
        raise ValueError(f"{field.name} is nested, so its table is not narrow")
    return lit(8)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join strategy hint to the narrow side of a join with an image table.

    Broadcasts it if it fits, so the images are not shuffled. Otherwise uses a shuffle hash join,
    which shuffles both sides but avoids sorting the images.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow ``df``, whose join key may be skewed, to a narrow ``lookup_df``.

    Spark broadcasts a small lookup table automatically. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle; the rebalance hint
    adds one when the lookup table was just grouped by the join key.
    """
    return df.join(lookup_df.hint("rebalance"), key, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, keep: bool = True
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, or all other rows if ``keep=False``."""
    return lookup_join(
        df, keys_df.select(key).distinct(), key, "left_semi" if keep else "left_anti"
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, keep: bool = True
) -> DataFrame:
    """Drop nearly all rows whose key is not in ``keys_df`` map-side, so a later join need not shuffle them.

    Uses a Bloom filter that is small enough to broadcast regardless of the number of keys. With
    ``keep=False``, returns the dropped rows instead, none of which has a key in ``keys_df``.
    """
    word_index = expr(f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})")
    bitmask = expr(
        f"shiftleft(1L, int(xxhash64({key}) >>> 58)) | shiftleft(1L, int(xxhash64({key}) >>> 52 & 63))"
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        bitmask.bitwiseAND(bloom_df["_bits"]) == bitmask
    )
    return df.join(
        broadcast(bloom_df), might_contain, "left_semi" if keep else "left_anti"
    )


def find_hot_keys(df: DataFrame, key: Column) -> dict[object, int]:
    """Map each ``key`` value with more than one task's share of the rows to its number of salt buckets."""
    n_tasks = task_count(df.sparkSession)
    skew_threshold = max(_MIN_HOT_KEY_ROWS, math.ceil(df.count() / n_tasks))
    hot_key_counts = collect_at_most(
        df.groupBy(key).count().filter(col("count") > skew_threshold),
        n_tasks,
        "hot keys",
    )
    return {
        value: _SALT_FACTOR * n_rows // skew_threshold
        for value, n_rows in hot_key_counts
    }


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to an image table like ``lookup_join``, salting keys with more than one task's share of the rows.

    Adaptive query execution measures skew on the narrow rows, before each is joined to its image,
    and would split such keys far too late. There are fewer hot keys than tasks, so their list
    can be broadcast, and only their images are replicated.
    """
    spark = df.sparkSession
    key = [key] if isinstance(key, str) else list(key)
    key_hash = xxhash64(*key)
    if not (hot_keys := find_hot_keys(df, key_hash)):
        return df.join(lookup_df, key, how)

    salt_counts_df = broadcast(
        spark.createDataFrame(
            pa.table({"_hash": list(hot_keys), "_parts": list(hot_keys.values())})
        )
    )
    n_salts = expr("coalesce(_parts, 1)")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_hash", key_hash).join(
            salt_counts_df, "_hash", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hash", "_parts")

    salted_df = add_salt(df, pmod(F.hash(salt_by), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def union_with_tag(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with each one's name in a leading column. Duplicates are kept and missing columns are null."""
    tagged_dfs = (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
