"""Tests for as-of price lookups on a catalog too large for a single task."""

import pytest

from shelfledger.operators.series import prices_as_of
from tests import builders as build
from tests.builders import utc_timestamp, create_df, values
from tests.task_log import SKEW_TEST_CONF, measure_max_shuffle_read


@pytest.mark.parametrize("n_polls", [1, 3000])
def test_task_size_is_bounded_with_few_shuffle_partitions(
    spark, configure, tmp_path, n_polls
):
    keys = [f"p{i:04}" for i in range(3000)]
    products = create_df(spark, "products", map(build.product, keys))
    rows = [build.price(key, 1, "01-05") for key in keys]
    rows += [
        build.price(keys[0], n_polls + 1 - poll, "01-06") for poll in range(n_polls)
    ]
    configure(
        SKEW_TEST_CONF
        | {"spark.sql.shuffle.partitions": 2, "spark.shelfledger.taskRows": 500}
    )

    snapshot = prices_as_of(
        products, create_df(spark, "prices", rows), [utc_timestamp("02-01")]
    )
    assert values(snapshot, "product_id", "price") == [(keys[0], 2)] + [
        (key, 1) for key in keys[1:]
    ]
    assert measure_max_shuffle_read(spark, tmp_path, lambda: snapshot) < 1300
