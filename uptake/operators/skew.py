"""Skew-aware joins between a large table and a lookup table.

A collection account can hold a third of the ledger. Adaptive query execution handles such skew only
for some query plans and not in stateful streams, so ledger joins salt hot keys explicitly.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.session import num_shuffle_partitions
from uptake.workspace import checkpointed

# Sample size per task, large enough to detect hot keys reliably.
SAMPLE_ROWS_PER_TASK = 1_000
# Keys with fewer rows are not worth salting, however small the table.
MIN_HOT_KEY_ROWS = 100
# Salt buckets are this many times smaller than the hot key threshold, as several may share a task.
SALT_BUCKETS_PER_HOT_SHARE = 8

# A table of this many ids takes 100 to 200 MB once it is broadcast.
MAX_BROADCAST_IDS = 2_000_000
# The equivalent limit for rows with a few fixed-width columns.
BROADCAST_ROWS = 500_000


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each key that fills over half a shuffle partition to its number of salt buckets.

    Null counts as a key. The number of hot keys is at most twice the number of partitions. They are
    detected from a sample of the key column, which affects row distribution but never join results.
    """
    total_rows = df.count()
    sample_size = min(
        total_rows, SAMPLE_ROWS_PER_TASK * num_shuffle_partitions(df.sparkSession)
    )
    sampled_keys = df.select(F.col(key).alias("key")).sample(
        sample_size / max(total_rows, 1), 0
    )
    return hot_keys_from_counts(sampled_keys.groupBy("key").count(), sample_size)


def hot_keys_from_counts(counts: DataFrame, total_rows: int | None = None) -> dict:
    """Find hot keys as in `find_hot_keys`, from precomputed (key, count) rows.

    Passing `total_rows`, the table's row count or a lower bound on it, saves a pass.
    """
    counts, num_partitions = counts.toDF("key", "count"), num_shuffle_partitions(
        counts.sparkSession
    )
    if total_rows is None:
        total_rows = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    threshold = max(MIN_HOT_KEY_ROWS, total_rows / num_partitions / 2)
    hot = (
        counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions)
        .collect()
    )
    return {
        value: math.ceil(SALT_BUCKETS_PER_HOT_SHARE * count / threshold)
        for value, count in hot
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot: Mapping | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Left- or inner-join on `key`, salting hot and null keys to distribute them across tasks.

    The salt is derived from `spread_by` and the input partition id, which also separates exact
    duplicates. Both are stable across task retries. Only the lookup rows of hot keys are
    replicated, once per salt. Detecting hot keys requires scanning `df` up front, unless `hot`
    supplies the result of `find_hot_keys` or the lookup is small enough to broadcast.

    Set `narrow` if the lookup has one row of a few numeric columns per key. This hints a shuffle
    hash join, which avoids sorting `df`.
    """
    if hot is None and is_auto_broadcastable(lookup):
        return _broadcast_join(df, lookup, key, how)
    num_buckets = _salt_bucket_count(
        F.col(key), find_hot_keys(df, key) if hot is None else hot
    )
    salt_hash = F.hash(spread_by, F.spark_partition_id())
    salt = F.when(F.col(key).isNull(), salt_hash).otherwise(
        F.pmod(salt_hash, num_buckets)
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_lookup = salted_lookup.hint("shuffle_hash") if narrow else salted_lookup
    joined = df.withColumn("_salt", salt).join(salted_lookup, [key, "_salt"], how)
    return joined.select(*df.columns, *lookup.drop(key).columns)


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a materialized lookup table with one bounded-width row per key.

    The lookup is counted unless it is auto-broadcastable. Up to `limit` rows are broadcast to avoid
    shuffling `df`; larger lookups fall back to `salted_join`.
    """
    if is_auto_broadcastable(lookup) or lookup.count() <= limit:
        return _broadcast_join(df, lookup, key, "left")
    return salted_join(df, lookup, key, spread_by)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def broadcast_if_small(ids: DataFrame, limit: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Count the materialized `ids` and add a broadcast hint if there are at most `limit`.

    Spark's own threshold is far lower, and by the time it has runtime size statistics, the large
    table being filtered is already being shuffled.
    """
    return F.broadcast(ids) if ids.count() <= limit else ids


def with_membership_flag(
    df: DataFrame,
    ids: DataFrame,
    flag_col: str,
    spread_by: str,
    limit: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Add `flag_col`, true if the row's id is in `ids`, a single column of distinct values."""
    [key] = ids.columns
    lookup = checkpointed(ids).withColumn(flag_col, F.lit(True))
    return left_join_lookup(df, lookup, key, spread_by, limit).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _broadcast_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    return df.join(F.broadcast(lookup), key, how).select(
        *df.columns, *lookup.drop(key).columns
    )


def _salt_bucket_count(key: Column, hot: Mapping) -> Column:
    bucket_counts = {
        value: num_buckets for value, num_buckets in hot.items() if value is not None
    }
    if not bucket_counts:
        return F.lit(1)
    bucket_map = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    return F.when(
        key.isin(list(bucket_counts)), F.element_at(bucket_map, key)
    ).otherwise(1)
