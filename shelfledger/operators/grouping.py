"""Latest rows, top-N rows and exact order statistics per group, without collecting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from shelfledger.operators.skew import hot_key_condition, task_count
from shelfledger.schemas import LOG_ORDER

# Decimal sort key constants: any bigint id fits between consecutive microseconds, and a null id sorts first.
_IDS_PER_MICROSECOND = "20000000000000000000"
_MISSING_ID = "-9999999999999999999"


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group according to ``order_by``, keeping all columns."""
    key_and_order_cols = {*keys, *(term for term in order_by if isinstance(term, str))}
    latest_row = F.max(
        struct(
            *order_by, *[name for name in df.columns if name not in key_and_order_cols]
        )
    )
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(df.columns)
    )


def prereduce_log(log: DataFrame) -> DataFrame:
    """Deduplicate log rows that differ only in ``price``, timestamp and id.

    Keeps the last row with a timestamp and the last row without one.

    This pre-aggregates for :func:`latest_per_group`, which has to sort its entire input. Encoding the timestamp
    and id as one numeric sort key lets Spark use hash aggregation, with one entry per group instead of per row.
    """
    group_cols = [name for name in log.columns if name not in ("price", *LOG_ORDER)]
    scaled_timestamp = coalesce(unix_micros("scraped_at"), lit(0)) * expr(
        _IDS_PER_MICROSECOND
    )
    with_sort_key = log.withColumn(
        "_place", scaled_timestamp + coalesce(col("id"), expr(_MISSING_ID))
    )
    latest = with_sort_key.groupBy(
        *group_cols, col("scraped_at").isNull().alias("_is_undated")
    ).agg(
        F.max("_place").alias("_last_place"),
        F.max("scraped_at").alias("scraped_at"),
        max_by("price", "_place").alias("price"),
    )
    return latest.withColumn(
        "id", (col("_last_place") - scaled_timestamp).try_cast("bigint")
    ).select(log.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark also applies the limit map-side, so even a large group shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def latest_log_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`latest_per_group` in log order, for high-cardinality keys with few rows per input partition.

    Rows are repartitioned by product to bound task size before sorting. Hot products are salted across all tasks.
    """
    n_tasks = task_count(log)
    is_hot = hot_key_condition(log, ["product_id"])
    if is_hot is None:
        return latest_per_group(log.repartition(n_tasks, "product_id"), keys, LOG_ORDER)
    salted = log.withColumn("_salt", when(is_hot, pmod(xxhash64("id"), n_tasks)))
    latest_per_salt = latest_per_group(
        salted.repartition(n_tasks, "product_id", "_salt"), [*keys, "_salt"], LOG_ORDER
    )
    return latest_per_group(
        latest_per_salt.drop("_salt").repartition(n_tasks, "product_id"),
        keys,
        LOG_ORDER,
    )


def cumulative_price_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_below`` and ``n_total`` to row counts (``n_rows``) per group and distinct ``price``.

    The window runs over distinct prices rather than raw rows, so its size is bounded by the price
    data type. In practice it holds a few thousand rows regardless of group size.
    """
    price_window = Window.partitionBy(*keys).orderBy("price")
    cumulative_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_below": F.sum("n_rows").over(cumulative_window) - col("n_rows"),
            "n_total": F.sum("n_rows").over(group_window),
        }
    )


def median_from_counts(window: WindowSpec | None = None) -> Column:
    """Compute the exact median from :func:`cumulative_price_counts`, as an aggregate or over a full-group window."""
    lower = F.max(when(col("n_below") * 2 < col("n_total"), col("price")))
    upper = F.max(when(col("n_below") * 2 <= col("n_total"), col("price")))
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
    return ((lower + upper) / 2).cast("decimal(9,3)")


def percentile_from_counts(percent: int) -> Column:
    """Compute the nearest-rank price percentile from :func:`cumulative_price_counts`, as an aggregate."""
    return F.max(when(col("n_below") * 100 < col("n_total") * percent, col("price")))
