"""Tests for deduplicating a price log that far exceeds the target row count per task."""

from shelfledger.jobs.maintenance import deduplicate_log
from shelfledger.sources.tables import PRICES
from tests import builders as build
from tests.builders import create_store, values
from tests.task_log import SKEW_TEST_CONF, measure_max_shuffle_read


def test_deduplication_distributes_large_day_and_hot_key_across_tasks(
    spark, configure, tmp_path
):
    retained_rows = [
        build.price(f"p{index}", 1, "01-01", in_stock=None) for index in range(3000)
    ]
    retained_rows += [build.price("p0", 1, None) for _ in range(2)]
    duplicated_indices = [0] * 1500 + [1, 2]
    duplicate_rows = [
        build.price(f"p{index}", 1, "01-01", in_stock=None)
        for index in duplicated_indices
    ]
    store = create_store(spark, tmp_path, prices=retained_rows + duplicate_rows)
    configure(
        SKEW_TEST_CONF
        | {
            "spark.shelfledger.taskRows": 400,
            "spark.sql.autoBroadcastJoinThreshold": "1m",
        }
    )

    removed_rows = []

    def run_deduplication():
        removed_rows.extend(values(deduplicate_log(store), "id", "kept_id"))
        return store.read(PRICES)

    assert measure_max_shuffle_read(spark, tmp_path, run_deduplication) < 1000
    assert removed_rows == [
        (duplicate["id"], retained_rows[index]["id"])
        for duplicate, index in zip(duplicate_rows, duplicated_indices)
    ]
    assert values(store.read(PRICES), "id") == [row["id"] for row in retained_rows]
