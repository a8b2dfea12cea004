"""Skew detection and joins that distribute hot keys across partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfledger.sources.scratch import materialize

# Row count below which a key is not worth splitting. Affects performance only, not results.
MIN_HOT_ROWS_SETTING = "spark.shelfledger.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Target row count for tasks that sort or buffer rows in memory. Also does not affect results.
TASK_ROWS_SETTING = "spark.shelfledger.taskRows"
DEFAULT_TASK_ROWS = 600_000

_BUCKETS_PER_PARTITION = 16
_SALTS_PER_TASK = 4
_BYTES_PER_BROADCAST_ROW = 64


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a task count that bounds the rows per task and keeps all cores busy. Triggers a count."""
    spark, n_rows = df.sparkSession, df.count()
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(
        1,
        min_tasks,
        min(spark.sparkContext.defaultParallelism, n_rows // DEFAULT_MIN_HOT_ROWS),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, ahead of a step far costlier than its input size suggests."""
    return df.repartition(shuffle_partitions(df), *keys)


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows with a hot key, or None if there are no hot keys.

    A key is hot if it has more than half the average number of rows per partition. A single scan of
    the key columns counts rows per hash bucket, which avoids shuffling the keys themselves and
    yields fewer than two hot buckets per partition. Other keys in the same bucket as a hot key
    also match, which adds a little overhead but does not affect results.
    """
    bucket, hot_fractions = _hot_buckets(df, keys)
    return bucket.isin(list(hot_fractions)) if hot_fractions else None


def _hot_buckets(df: DataFrame, keys: Sequence[str]) -> tuple[Column, dict[int, float]]:
    """Return the hash bucket expression and the fraction of all rows in each hot bucket."""
    n_partitions = shuffle_partitions(df)
    bucket_bits = (n_partitions * _BUCKETS_PER_PARTITION).bit_length()
    bucket = shiftrightunsigned(xxhash64(*keys), 64 - bucket_bits)
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    stats = bucket_counts.agg(
        collect_list(
            when(col("count") > min_hot_rows, struct("bucket", "count"))
        ).alias("large"),
        F.sum("count").alias("total"),
    )
    hot_buckets = F.filter(
        "large", lambda entry: entry["count"] > col("total") / (2 * n_partitions)
    )
    hot_counts, total_rows = stats.select(sort_array(hot_buckets), "total").first()
    return bucket, {bucket_id: count / total_rows for bucket_id, count in hot_counts}


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate over the same keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    The aggregate's existing partitioning would prevent that, so it is rebalanced first.
    Spark can still broadcast it if its runtime size is small enough.
    """
    return df.join(summary_df.hint("rebalance"), list(keys), how)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to distribute them across partitions.

    AQE detects skew from compressed sizes, so it misses hot keys whose rows are narrow and compress well.
    This join uses row counts instead, at the cost of an extra scan of the keys. Only hot keys are replicated
    in the lookup table, in proportion to their row counts, so a large table grows by less than half
    regardless of how many keys are hot.
    """
    bucket, hot_fractions = _hot_buckets(df, keys)
    if not hot_fractions:
        return df.join(lookup_df, list(keys), how)
    salt_counts = [
        math.ceil(min(_SALTS_PER_TASK * f, 1) * shuffle_partitions(df))
        for f in hot_fractions.values()
    ]
    salt_count_map = map_from_arrays(
        lit(list(hot_fractions)).cast("array<bigint>"), lit(salt_counts)
    )
    n_salts = (
        when(bucket.isin(list(hot_fractions)), salt_count_map[bucket])
        .otherwise(1)
        .cast("bigint")
    )
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_summary_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`salted_lookup_join` on an aggregate, rebalanced for AQE skew handling as in :func:`join_summary`."""
    return salted_lookup_join(df, summary_df.hint("rebalance"), keys, salt_by, how)


def prefilter_by_products(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Filter prices to the keys in ``products``, if those keys are small enough to broadcast.

    This is only an optimization for downstream steps, so above the broadcast limit all rows are returned.
    """
    keys = materialize(products.select("product_id").distinct())
    n_bytes = (
        keys.agg(F.sum(octet_length("product_id") + _BYTES_PER_BROADCAST_ROW)).first()[
            0
        ]
        or 0
    )
    return (
        prices.join(broadcast(keys), "product_id", "left_semi")
        if n_bytes <= MAX_BROADCAST_BYTES
        else prices
    )


def salted_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run a salted inner join that distributes high fan-out keys across all partitions.

    AQE detects skew from a join's input, so it misses keys with few input rows but very many output
    rows. Each row of ``large_df`` is salted by its ``salt_by`` column, and each row of ``small_df``
    is replicated for the salts present for its key, so the replicated rows never outnumber the
    output rows.
    """
    n_partitions = shuffle_partitions(large_df)
    salted = large_df.withColumn("_salt", pmod(xxhash64(salt_by), n_partitions))
    if keys:
        replicated = small_df.join(salted.select(*keys, "_salt").distinct(), list(keys))
    else:
        replicated = small_df.withColumn(
            "_salt", explode(sequence(lit(0).cast("bigint"), lit(n_partitions - 1)))
        )
    # Force a sort-merge join, because broadcasting the salted side would undo the repartitioning.
    return (
        repartition_by_keys(salted, *keys, "_salt")
        .hint("merge")
        .join(replicated, [*keys, "_salt"])
        .drop("_salt")
    )
