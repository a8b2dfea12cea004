"""Exact distinct counts for high-cardinality columns."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from shelfledger.operators.skew import task_count
from shelfledger.schemas import BIGINT, schema

_CHUNK_ROWS = 250_000


def distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    agg_functions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``n_distinct`` non-null values of ``column``, and optional aggregates per group.

    ``agg_functions`` maps bigint column names to ``sum`` or ``max``.

    A standard distinct count buffers all of a task's values in memory, then shuffles one row per value. This
    instead hashes values into buckets of bounded size and shuffles one array per group, bucket and chunk of rows.
    """
    agg_functions, n_buckets = {"n_rows": "sum", **(agg_functions or {})}, task_count(
        df
    )
    bucket_keys = [*keys, "_bucket"]
    helper_cols = {
        "_bucket": pmod(xxhash64(column), n_buckets).cast("int"),
        "n_rows": lit(1).cast(BIGINT),
    }
    bucketed = df.withColumns(helper_cols).select(
        *bucket_keys, *agg_functions, col(column).alias("_value")
    )
    types = {field.name: field.dataType for field in bucketed.schema}
    partial_schema = schema(**types | {"_value": ArrayType(types["_value"])})
    arrow_schema = to_arrow_schema(partial_schema)
    arrow_aggs = [*agg_functions.items(), ("_value", "distinct")]

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        aggregated = (
            pa.Table.from_batches(chunk)
            .group_by(bucket_keys, use_threads=False)
            .aggregate(arrow_aggs)
        )
        aggregated = aggregated.select([*bucket_keys, *map("_".join, arrow_aggs)])
        return (
            aggregated.rename_columns(arrow_schema.names)
            .cast(arrow_schema)
            .to_batches()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            if (n_rows := n_rows + len(batch)) >= _CHUNK_ROWS:
                yield from aggregate_chunk(chunk)
                chunk, n_rows = [], 0
        if n_rows:
            yield from aggregate_chunk(chunk)

    merge_exprs = [
        call_function(function, col(name)).alias(name)
        for name, function in agg_functions.items()
    ]
    n_distinct = size(array_distinct(flatten(collect_list("_value")))).alias(
        "n_distinct"
    )
    partial_aggs = bucketed.mapInArrow(
        aggregate_partition, partial_schema
    ).repartitionById(n_buckets, col("_bucket"))
    bucket_aggs = partial_aggs.groupBy(*bucket_keys).agg(n_distinct, *merge_exprs)
    return bucket_aggs.groupBy(*keys).agg(
        F.sum("n_distinct").alias("n_distinct"), *merge_exprs
    )
