"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from shelfledger.operators import redirects, runs, validation, views
from shelfledger.operators.sequences import (
    with_sequence_columns,
    number_rows,
    collapse_state_intervals,
)
from shelfledger.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    hot_key_condition,
    join_summary,
    prefilter_by_products,
    salted_join,
    salted_lookup_join,
)
from shelfledger.schemas import INPUT_TABLES, LOG_ORDER
from tests import builders as build
from tests.builders import create_df, values
from tests.task_log import SKEW_TEST_CONF, measure_max_shuffle_read


@pytest.fixture
def many_small_tasks(configure):
    configure({MIN_HOT_ROWS_SETTING: 0, "spark.sql.shuffle.partitions": 16})


@pytest.fixture
def log():
    """Return price rows for one hot product and many low-volume ones. Most rows share the same timestamp."""
    rng = random.Random(3)
    product_ids = ["hot"] * 600 + [f"p{index}" for index in range(100)] * 3
    timestamps = ["01-01", "01-03", *["01-02"] * 6]
    rows = [
        build.price(
            product_id,
            1,
            rng.choice(timestamps),
            in_stock=rng.choice([None] * 30 + [True, False]),
        )
        for product_id in product_ids
    ]
    return sorted(
        rows, key=lambda row: (row["product_id"], row["scraped_at"], row["id"])
    )


def group_by_product(sorted_rows):
    return [
        list(rows)
        for _, rows in groupby(sorted_rows, key=lambda row: row["product_id"])
    ]


def measure_max_task_share(df, of="true"):
    """Return the largest fraction of rows matching the SQL condition ``of`` that any single task produces."""
    with_task_df = df.withColumn("task", when(expr(of), spark_partition_id()))
    partition_ids = with_task_df.toArrow()["task"].drop_null().to_pylist()
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_hot_key_condition_matches_only_oversized_groups(spark, log, many_small_tasks):
    prices_df = create_df(spark, "prices", log)
    hot_product_ids = values(
        prices_df.filter(hot_key_condition(prices_df, ["product_id"])), "product_id"
    )
    assert hot_product_ids.count("hot") == 600 and len(hot_product_ids) < 620
    assert hot_key_condition(prices_df, ["id"]) is None


def test_sequence_columns_are_correct_across_partitions(spark, log, many_small_tasks):
    expected = []
    for rows in group_by_product(log):
        in_stock_ids = [row["id"] if row["in_stock"] else None for row in rows]
        for index, row in enumerate(rows):
            previous_id, next_id = (
                next(filter(None, candidates), None)
                for candidates in (
                    in_stock_ids[:index][::-1],
                    in_stock_ids[index + 1 :],
                )
            )
            expected.append((row["id"], index + 1, previous_id, next_id))

    sequenced_df = with_sequence_columns(
        create_df(spark, "prices", log),
        ["product_id"],
        LOG_ORDER,
        when(col("in_stock"), col("id")),
    )
    assert values(sequenced_df, "id", "position", "previous", "following") == sorted(
        expected
    )
    assert (
        measure_max_task_share(sequenced_df, of="product_id = 'hot' AND position > 0")
        < 0.15
    )


def test_state_intervals_are_merged_across_partitions(spark, log, many_small_tasks):
    expected = []
    for rows in group_by_product(log):
        intervals = [
            list(interval)
            for _, interval in groupby(rows, key=lambda row: row["in_stock"])
        ]
        next_starts = [interval[0]["scraped_at"] for interval in intervals[1:]] + [None]
        for interval, next_at in zip(intervals, next_starts):
            expected.append(
                (
                    interval[0]["id"],
                    interval[-1]["scraped_at"],
                    len(interval),
                    next_at,
                    interval is intervals[0],
                )
            )

    intervals_df = collapse_state_intervals(
        create_df(spark, "prices", log), ["product_id"], ["in_stock"]
    )
    assert values(
        intervals_df, "first_id", "last_at", "n_rows", "next_at", "is_first"
    ) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_row_numbers_are_ordered_and_contiguous(spark, many_small_tasks, size):
    df = spark.range(size).select((-col("id")).alias("key")).repartition(7)
    numbered_df, row_count = number_rows(df, ["key"], "number", after=5_000_000_000)
    assert row_count == size
    assert values(numbered_df) == [
        (position - size, 5_000_000_000 + position) for position in range(1, size + 1)
    ]


def test_join_summary_splits_skewed_partition(spark, configure, many_small_tasks):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, id % 997, -1)")
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert measure_max_task_share(joined_df, of="key = -1") < 0.2


@pytest.mark.parametrize(("limit", "expected"), [(1000, ["a"]), (10, ["a", "b"])])
def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, limit, expected):
    monkeypatch.setattr("shelfledger.operators.skew.MAX_BROADCAST_BYTES", limit)
    prices_df = create_df(
        spark, "prices", [build.price(product_id, 1, "01-01") for product_id in "ab"]
    )
    products_df = create_df(spark, "products", [build.product("a")])
    assert (
        values(prefilter_by_products(prices_df, products_df), "product_id") == expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_salted_join_distributes_hot_key_without_dropping_rows(
    spark, many_small_tasks, keys
):
    constant_key_cols = dict.fromkeys(keys, col("id") >= 0)
    large_df = (
        spark.range(500).withColumns(constant_key_cols).withColumnRenamed("id", "a")
    )
    small_df = (
        spark.range(4).withColumns(constant_key_cols).withColumnRenamed("id", "b")
    )
    joined_df = salted_join(large_df, small_df, keys, salt_by="a")
    assert values(joined_df, "a", "b") == [(a, b) for a in range(500) for b in range(4)]
    assert measure_max_task_share(joined_df) < 0.35


@pytest.fixture
def no_broadcasts(configure, many_small_tasks):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def generate_skewed_df(spark, table_name, **expressions):
    """Generate 30,000 input table rows from SQL expressions over ``n`` and ``key`` (0 in a third of the rows)."""
    base_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id AS n", "if(id % 3 = 0, 0, id) AS key"
    )
    columns = {
        field.name: expr(expressions.get(field.name, "NULL"))
        for field in INPUT_TABLES[table_name]
    }
    return base_df.select(
        [
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in INPUT_TABLES[table_name]
        ]
    )


def test_salted_lookup_join_distributes_hot_key_without_aqe_skew_join(
    spark, configure, no_broadcasts
):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    products_df = (
        generate_skewed_df(spark, "products", product_id="n", brand="n")
        .filter("product_id != '1'")
        .drop("id")
    )
    joined_df = salted_lookup_join(
        generate_skewed_df(spark, "prices", id="n", product_id="key"),
        products_df,
        ["product_id"],
        salt_by="id",
    )
    assert values(joined_df.groupBy(col("brand") == col("product_id")).count()) == [
        (None, 1),
        (True, 29_999),
    ]
    assert measure_max_task_share(joined_df) < 0.15


def test_catalogue_joins_distribute_hot_product(spark, no_broadcasts):
    products_df = generate_skewed_df(spark, "products", product_id="n")
    prices_df = generate_skewed_df(
        spark,
        "prices",
        product_id="key",
        price="hash(n) % 9999",
        scraped_at="2e9 + hash(n) % 1e7",
    )
    assert (
        measure_max_task_share(
            views.price_history(products_df, prices_df, build.utc_timestamp("05-01"))
        )
        < 0.15
    )
    assert (
        measure_max_task_share(validation.with_known_flag(prices_df, products_df))
        < 0.15
    )


def test_response_joins_distribute_hot_part_number(spark, no_broadcasts):
    products_df = generate_skewed_df(
        spark,
        "products",
        product_id="n",
        product="md5(string(n))",
        url="1000000 + key",
        active="true",
    )
    responses_df = generate_skewed_df(
        spark, "responses", part_number="1000000 + n", run_ts="0"
    )
    decoded_df = responses_df.selectExpr("*", "1D AS offer", "true AS in_stock")
    runs_df = spark.range(2).selectExpr("timestamp(id) AS run_ts")
    assert measure_max_task_share(runs.priced_products(products_df, decoded_df)) < 0.15
    assert (
        measure_max_task_share(
            runs.collection_rejects(products_df, runs_df, decoded_df)
        )
        < 0.15
    )


def test_event_log_shows_skew_in_unsalted_join(spark, configure, tmp_path):
    configure(SKEW_TEST_CONF)
    prices_df = generate_skewed_df(spark, "prices", product_id="key")
    products_df = generate_skewed_df(spark, "products", product_id="n")
    assert (
        measure_max_shuffle_read(
            spark,
            tmp_path,
            lambda: prices_df.join(products_df, "product_id", "left_semi"),
        )
        > 10_000
    )


def test_many_hot_keys_do_not_replicate_entire_lookup_table(spark, configure, tmp_path):
    configure(SKEW_TEST_CONF)
    prices_df = generate_skewed_df(spark, "prices", id="n", product_id="n % 24")
    products_df = generate_skewed_df(spark, "products", product_id="n")
    joined_df = salted_lookup_join(
        prices_df,
        products_df.select("product_id"),
        ["product_id"],
        salt_by="id",
        how="inner",
    )
    assert joined_df.count() == 30_000
    assert measure_max_shuffle_read(spark, tmp_path, lambda: joined_df) < 2 * 3750


def test_resolve_urls_distributes_hot_redirect_target(spark, configure, tmp_path):
    configure(SKEW_TEST_CONF)
    products_df = generate_skewed_df(spark, "products", product_id="n", url="key")
    redirects_df = generate_skewed_df(
        spark,
        "redirects",
        redirect_id="n",
        from_url="n",
        to_url="concat('moved/', key)",
        seen_at="0",
    )
    # An even split of both tables is 3,750 rows per task, while the hot redirect target alone has 10,000.
    assert (
        measure_max_shuffle_read(
            spark, tmp_path, lambda: redirects.resolve_urls(products_df, redirects_df)
        )
        < 1.5 * 3750
    )
