"""Tests for the read cost of refreshing the latest_prices view."""

import json

from shelfledger.jobs.live_views import LiveViews
from shelfledger.sources.tables import PRICES
from tests import builders as build
from tests.builders import create_df, create_store, values
from tests.task_log import measure_max_shuffle_read


def test_price_log_is_rescanned_only_after_rewrite(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        [build.product("a")],
        [build.price("a", 1, "01-02") for _ in range(1000)],
    )
    LiveViews(store)
    assert values(spark.table("latest_prices"), "price") == [1]

    with store.transaction():
        store.append(
            PRICES,
            create_df(
                spark,
                "prices",
                [build.price("a", 2, "01-03"), build.price("a", 3, "01-01")],
            ),
        )
    measure_max_shuffle_read(spark, tmp_path, lambda: spark.table("latest_prices"))
    events = map(json.loads, (tmp_path / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics) < 100
    )
    assert values(spark.table("latest_prices"), "price") == [2]

    with store.transaction():
        store.replace(
            PRICES, create_df(spark, "prices", []), ["2025-01-02", "2025-01-03"]
        )
    assert values(spark.table("latest_prices"), "price") == [3]
