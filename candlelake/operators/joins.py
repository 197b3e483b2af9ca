"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from candlelake.functions.values import all_of

MAX_LITERALS = 1000

# Bloom filter sizes for ``with_bloom_filter_flag``, in 64-bit words. Only non-zero words are broadcast.
_SIEVE_WORDS, _REGION_WORDS = 1 << 21, 1 << 18


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join on identically named keys with null-safe equality, so nulls match as they do in ``groupBy``.

    Also use this to join a per-key aggregate back to its source rows. A plain equi-join would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting a skewed key. Here
    both sides are read directly from a shuffle, so AQE can split it.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def with_bloom_filter_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    *key_cols: str | Column,
    words: int = _SIEVE_WORDS,
) -> DataFrame:
    """Add a ``suspect`` flag that is true for every row whose key is in ``lookup_df``, plus a few false positives.

    Unflagged rows can then skip a join's shuffle. The check uses a fixed-size broadcast Bloom filter, whose false
    positive rate rises as it fills up, noticeably from about five keys per word.
    """
    word_index = pmod(xxhash64(*key_cols), words).alias("word")
    bit_index = shiftrightunsigned(xxhash64(*key_cols), 58)
    masks_df = lookup_df.groupBy(word_index).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias("mask")
    )
    probed_df = df.select("*", word_index).join(broadcast(masks_df), "word", "left")
    return probed_df.select(
        *df.columns, bit_get("mask", bit_index).eqNullSafe(1).alias("suspect")
    )


def prefilter_by_region(
    df: DataFrame, lookup_df: DataFrame, region_cols: Sequence[str | Column]
) -> DataFrame:
    """Keep rows whose region (a coarse key, such as symbol and month) is in ``lookup_df``, without shuffling ``df``.

    A few false positives may remain, so follow this with an inner or outer join. Spark would push a semi-join or
    an anti-join down below the prefilter.
    """
    return (
        with_bloom_filter_flag(df, lookup_df, *region_cols, words=_REGION_WORDS)
        .where("suspect")
        .drop("suspect")
    )


def sparse_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    region_cols: Sequence[str | Column],
) -> DataFrame:
    """Run a null-safe left join that shuffles only rows passing the prefilter. ``keys`` must determine the region."""
    unmatched_df = (
        with_bloom_filter_flag(df, lookup_df, *region_cols, words=_REGION_WORDS)
        .where("NOT suspect")
        .drop("suspect")
    )
    return join_on_keys(
        prefilter_by_region(df, lookup_df, region_cols), lookup_df, keys, "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)


def with_shards(
    df: DataFrame, keys: Sequence[str], salt: Column, shard_size: int
) -> DataFrame:
    """Hash each key's rows into shards of about ``shard_size`` rows, adding ``shards`` (count) and ``shard`` (index)."""
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / shard_size).alias("shards"))
        .where(col("shards") > 1)
    )
    with_counts_df = join_on_keys(df, hot_keys_df, keys, "left").fillna({"shards": 1})
    return with_counts_df.withColumn("shard", pmod(xxhash64(salt), col("shards")))


def salted_join(
    df: DataFrame,
    skewed_df: DataFrame,
    join_key: str,
    salt: Column,
    shard_size: int = 256,
) -> DataFrame:
    """Inner join ``df`` to ``skewed_df``, salting hot keys. ``df`` must have a bounded number of rows per key.

    The cost of this join is dominated by its output size, which AQE cannot predict. Hot keys in ``skewed_df`` are
    therefore split into shards and spread over a fixed number of partitions that AQE will not coalesce.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded_df = with_shards(skewed_df, [join_key], salt, shard_size).drop("shards")
    replicated_df = df.join(sharded_df.select(join_key, "shard").distinct(), join_key)
    repartitioned_df = sharded_df.repartition(num_partitions, join_key, "shard").hint(
        "shuffle_hash"
    )
    return replicated_df.join(repartitioned_df, [join_key, "shard"]).drop("shard")


def semi_join_with_pruning(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    region_cols: Sequence[str | Column] = (),
) -> DataFrame:
    """Return exactly the rows of ``df`` that match a row of ``lookup_df`` on ``join_keys``.

    Applies ``prune_scan`` on the first key, then ``prefilter_by_region``, then a join to remove false positives.
    ``region_cols`` defaults to the join keys and must be functionally dependent on them.
    """
    candidates_df = prefilter_by_region(
        prune_scan(df, lookup_df, join_keys[0]), lookup_df, region_cols or join_keys
    )
    return join_on_keys(
        candidates_df, lookup_df.select(*join_keys).distinct(), join_keys
    )


def prune_scan(df: DataFrame, lookup_df: DataFrame, col_name: str) -> DataFrame:
    """Push down an IN filter on ``col_name`` if ``lookup_df`` has few distinct values. A join must still follow."""
    values_df = (
        lookup_df.select(col_name)
        .distinct()
        .limit(MAX_LITERALS + 1)
        .select(col(col_name).cast("string"))
    )
    values = [value for (value,) in values_df.collect()]
    if len(values) > MAX_LITERALS:
        return df
    in_predicate = col(col_name).isin([value for value in values if value is not None])
    return df.where(
        in_predicate | col(col_name).isNull() if None in values else in_predicate
    )
