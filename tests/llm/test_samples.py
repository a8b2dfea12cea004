"""Test that hash sampling is exact and keeps the rows handled by a single task close to the sample size."""

import pytest
from pyspark.sql.functions import xxhash64

from shelfledger.llm.corpus import hash_sample, is_sample_candidate
from tests.builders import values


@pytest.mark.parametrize("count, size", [(0, 5), (3, 5), (50_000, 1), (50_000, 1000)])
def test_hash_sample_returns_rows_with_lowest_hashes(spark, count, size):
    df = spark.range(0, count, numPartitions=7)
    hash_col = xxhash64("id")
    assert values(hash_sample(df, hash_col, size), "id") == values(
        df.orderBy(hash_col).limit(size), "id"
    )


@pytest.mark.parametrize("count", [10_000, 2_000_000])
def test_candidate_count_does_not_grow_with_table_size(spark, count):
    assert (
        1000
        <= spark.range(count)
        .filter(is_sample_candidate(xxhash64("id"), 1000, count))
        .count()
        < 1500
    )
