"""Skew-tolerant window operations: lag/lead, row numbering and state intervals (gaps and islands).

A window processes each group in a single task, and one product polled all day can account for a third
of the log. Hot groups are therefore range-partitioned into consecutive slices. The window runs within
each slice, and one or two summary rows per slice propagate state across slice boundaries. All other
groups use a regular window. Both paths give the same results as a regular window.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfledger.operators.skew import hot_key_condition, shuffle_partitions
from shelfledger.schemas import LOG_ORDER
from shelfledger.sources.scratch import materialize, materialize_as_parquet

_SLICE_COLUMN = "_slice"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``after + 1`` in the given order, returning the result and the row count.

    Each task numbers its own range partition of the sorted rows. One count per partition is collected
    to the driver to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sorted(
        sorted_df.groupBy(_SLICE_COLUMN).agg(F.min(output_col), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in slice_stats), initial=after + 1))
    offsets = {
        slice_id: start - min_id
        for (slice_id, min_id, _), start in zip(slice_stats, starts)
    }
    offset_by_slice = lit(
        [offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)]
    )
    numbered = sorted_df.withColumn(
        output_col, col(output_col) + get(offset_by_slice, col(_SLICE_COLUMN))
    )
    return numbered.drop(_SLICE_COLUMN), starts[-1] - starts[0]


def with_sequence_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add row number, lag and lead columns per group. Keys must be non-null and ``order_by`` must have no ties.

    ``position`` is 1-based; ``previous`` and ``following`` hold the nearest non-null ``value``
    before and after the row. Spark prunes any of the three columns that are unused.
    """
    regular_df, hot_df = _split_hot_groups(
        df.withColumn("_value", value), keys, order_by
    )
    result = _place(regular_df, keys, order_by)
    if hot_df is not None:
        result = result.unionByName(_sequence_across_slices(hot_df, keys, order_by))
    return result.drop("_value")


def collapse_state_intervals(
    log: DataFrame, keys: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each group's consecutive timestamped log rows with equal ``state_cols`` into one interval.

    Besides the key and state columns, each interval has ``first_id``, ``first_at``, ``last_at``, ``n_rows``,
    ``next_at`` (the start of the next interval, or null) and ``is_first`` (no interval precedes it).
    """
    regular_df, hot_df = _split_hot_groups(
        log.select(*keys, *state_cols, *LOG_ORDER), keys, LOG_ORDER
    )
    result = _collapse_within_groups(regular_df, keys, state_cols)
    if hot_df is None:
        return result

    slice_intervals = _collapse_within_groups(
        _repartition_by_slice(hot_df), [*keys, _SLICE_COLUMN], state_cols
    ).drop(_SLICE_COLUMN)
    is_at_boundary = col("is_first") | col("next_at").isNull()
    merged_intervals = _merge_slice_intervals(
        slice_intervals.filter(is_at_boundary), keys, state_cols
    )
    return result.unionByName(slice_intervals.filter(~is_at_boundary)).unionByName(
        merged_intervals
    )


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows tagged with a slice ID (``None`` if there are no hot keys)."""
    is_hot = hot_key_condition(df, keys)
    if is_hot is None:
        return df, None
    hot_df = df.filter(is_hot).repartitionByRange(
        shuffle_partitions(df), *keys, *order_by
    )
    # Spark resamples range bounds on every execution, so materialize to keep the slices stable.
    return df.filter(~is_hot), materialize(
        hot_df.withColumn(_SLICE_COLUMN, spark_partition_id())
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID. Hot-key rows compress so well that Spark would otherwise coalesce them into one task."""
    return sliced_df.repartitionById(shuffle_partitions(sliced_df), _SLICE_COLUMN)


def _nearest_non_null(function_name: str, column: str, window: WindowSpec) -> Column:
    return expr(f"{function_name}({column}) IGNORE NULLS").over(window)


def _place(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "previous": _nearest_non_null("lag", "_value", window),
            "following": _nearest_non_null("lead", "_value", window),
        }
    )


def _sequence_across_slices(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sort_key_if_non_null = when(col("_value").isNotNull(), struct(*order_by))
    slice_stats = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        count("*").alias("_size"),
        min_by("_value", sort_key_if_non_null).alias("_first"),
        max_by("_value", sort_key_if_non_null).alias("_last"),
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    boundary_state = slice_stats.select(
        *keys,
        _SLICE_COLUMN,
        (F.sum("_size").over(cross_slice_window) - col("_size")).alias("_offset"),
        _nearest_non_null("lag", "_last", cross_slice_window).alias("_before"),
        _nearest_non_null("lead", "_first", cross_slice_window).alias("_after"),
    )
    return (
        _place(_repartition_by_slice(sliced_df), [*keys, _SLICE_COLUMN], order_by)
        .join(materialize_as_parquet(boundary_state), [*keys, _SLICE_COLUMN])
        .withColumns(
            {
                "position": col("position") + col("_offset"),
                "previous": coalesce("previous", "_before"),
                "following": coalesce("following", "_after"),
            }
        )
        .drop(_SLICE_COLUMN, "_offset", "_before", "_after")
    )


def _collapse_within_groups(
    log: DataFrame, keys: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Build intervals by filtering to their start and end rows, then pairing each start with its end."""
    window = Window.partitionBy(*keys).orderBy(*LOG_ORDER)
    current_state = struct(*state_cols)
    flagged = log.withColumns(
        {
            "opens": ~current_state.eqNullSafe(lag(current_state).over(window)),
            "closes": ~current_state.eqNullSafe(lead(current_state).over(window)),
            "next_at": lead("scraped_at").over(window),
            "position": row_number().over(window).cast("bigint"),
        }
    )
    end_fields = struct("position", "scraped_at", "next_at")
    return (
        flagged.filter(col("opens") | col("closes"))
        .withColumn(
            "end",
            when(col("closes"), end_fields).otherwise(lead(end_fields).over(window)),
        )
        .filter("opens")
        .select(
            *keys,
            *state_cols,
            col("id").alias("first_id"),
            col("scraped_at").alias("first_at"),
            col("end.scraped_at").alias("last_at"),
            (col("end.position") - col("position") + 1).alias("n_rows"),
            col("end.next_at").alias("next_at"),
            (col("position") == 1).alias("is_first"),
        )
    )


def _merge_slice_intervals(
    intervals: DataFrame, keys: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Merge each slice's first interval into the previous slice's last interval if their states are equal."""
    window = Window.partitionBy(*keys).orderBy("first_at", "first_id")
    is_continuation = col("is_first") & struct(*state_cols).eqNullSafe(
        lag(struct(*state_cols)).over(window)
    )
    next_at = coalesce("next_at", lead("first_at").over(window))
    sort_key = struct("first_at", "first_id")
    return (
        intervals.withColumns({"opens": ~is_continuation, "next_at": next_at})
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy(*keys, *state_cols, "stretch")
        .agg(
            min_by("first_id", sort_key).alias("first_id"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
            max_by("next_at", sort_key).alias("next_at"),
        )
        .withColumn("is_first", col("stretch") == 1)
        .drop("stretch")
    )
