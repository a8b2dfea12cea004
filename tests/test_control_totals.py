"""Tests for exact control totals and key checks that avoid a row-level shuffle of the price log."""

from decimal import Decimal

from shelfledger.operators.distinct import distinct_counts
from shelfledger.operators.log_quality import control_totals
from tests.builders import values
from tests.task_log import SKEW_TEST_CONF, measure_max_shuffle_read


def test_distinct_product_counts_are_exact_with_few_shuffle_records(
    spark, configure, tmp_path
):
    configure(SKEW_TEST_CONF | {"spark.shelfledger.taskRows": 5000})
    prices_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id",
        "if(id % 2 = 0, 'x', NULL) AS retailer",
        "CAST(nullif(id % 8000, 0) AS string) AS product_id",
        "999999.99 AS price",
    )
    totals_df = control_totals(prices_df, ["retailer"])
    price_sum = Decimal("9999999900.00")
    assert values(totals_df) == [
        (None, 10_000, 4000, price_sum, 19_999),
        ("x", 10_000, 3999, price_sum, 19_998),
    ]
    assert measure_max_shuffle_read(spark, tmp_path, lambda: totals_df) < 50


def test_distinct_counts_deduplicates_across_partitions(spark):
    ids_df = spark.range(100).union(spark.range(99, 200))
    assert values(distinct_counts(ids_df, [], "id"), "n_rows", "n_distinct") == [
        (201, 200)
    ]
