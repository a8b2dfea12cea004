"""Tests for streaming jobs with late data, redelivered rows and restarts."""

import pytest
from pyspark.sql.functions import lit

from shelfledger.jobs import maintenance
from shelfledger.schemas import SERIES_KEYS
from shelfledger.sources.tables import PRICES, PRODUCTS
from shelfledger.streaming import edits, ingest, monitoring, prices
from shelfledger.streaming.deliveries import read_landing_stream
from tests import builders as build
from tests.builders import (
    utc_timestamp,
    write_landing_file,
    create_store,
    reopen_store,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    products = [
        build.product(product_id, url=f"x-100000{index}", type="competitor")
        for index, product_id in enumerate("ab", 1)
    ]
    return create_store(
        spark, tmp_path, products, [build.price("a", 1, "05-01 03:00", id=100)]
    )


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Provide a helper that writes a landing file per table, runs a job once and returns the reopened store."""

    def run_job(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_landing_file(tmp_path / table, table, rows)
        job(
            *[
                read_landing_stream(spark, tmp_path / table, table)
                for table in rows_by_table
            ],
            store.root,
        )
        return reopen_store(store)

    return run_job


def test_restart_reads_only_new_files(spark, store, deliver, tmp_path):
    version = deliver(
        monitoring.maintain_error_rates, responses=[build.response("1", None)]
    ).version
    monitoring.maintain_error_rates(
        read_landing_stream(spark, tmp_path / "responses", "responses"), store.root
    )
    assert reopen_store(store).version == version


def test_ingest_corrects_only_rows_it_inserted(deliver, stop_at_commit):
    def ingest_and_read_log(*responses):
        rows = [
            build.response(
                part_number, build.response_body(offer), response_id=response_id
            )
            for response_id, part_number, offer in responses
        ]
        return values(
            deliver(ingest.ingest_responses, responses=rows).read(PRICES),
            "id",
            "product_id",
            "price",
        )

    existing_row = (100, "a", 1)
    with stop_at_commit(published=True):
        ingest_and_read_log((10, "1000001", "1"))
    assert ingest_and_read_log((5, "1000001", "9"), (11, "1000002", "2")) == [
        existing_row,
        (101, "a", 1),
        (102, "b", 2),
    ]
    assert ingest_and_read_log((12, "1000002", "1000000")) == [existing_row]
    assert ingest_and_read_log((13, "1000002", None)) == [existing_row, (103, "a", 1)]


def test_ingest_does_not_reinsert_archived_rows(deliver):
    old_response = build.response("1000001", build.response_body("2"), "01-01")
    maintenance.archive_old_prices(
        deliver(ingest.ingest_responses, responses=[old_response]),
        utc_timestamp("05-01"),
    )
    store = deliver(
        ingest.ingest_responses,
        responses=[
            old_response,
            build.response("1000002", build.response_body("3"), "01-01"),
        ],
    )
    assert values(store.read(PRICES), "price") == [1, 3]


def test_retailers_are_ingested_independently(spark, store, tmp_path):
    for retailer, offer in [("Zed", "2"), ("Élan", "3")]:
        write_landing_file(
            tmp_path / offer,
            "responses",
            [build.response("1000001", build.response_body(offer))],
        )
        ingest.ingest_responses(
            read_landing_stream(spark, tmp_path / offer, "responses"),
            store.root,
            retailer,
        )
    assert values(reopen_store(store).read(PRICES), "price", "retailer") == [
        (1, "Varnwick"),
        (2, "Zed"),
        (3, "Élan"),
    ]


def test_late_price_does_not_overwrite_newer_price(deliver):
    deliver(
        prices.maintain_latest_prices,
        prices=[build.price("a", 1, "03-01"), build.price("b", 2, None)],
    )
    store = deliver(
        prices.maintain_latest_prices,
        prices=[build.price("a", 3, "02-01"), build.price("b", 4, "06-01")],
    )
    assert values(store.read(prices.LATEST_PRICES), "product_id", "price") == [
        ("a", 1),
        ("b", 2),
    ]


def test_late_prices_insert_update_and_retract_alerts(deliver):
    def process_and_read_alerts(*rows):
        store = deliver(
            prices.maintain_price_drop_alerts,
            prices=[build.price("a", *row) for row in rows],
        )
        return values(store.read(prices.PRICE_DROP_ALERTS), "old_price", "new_price")

    assert process_and_read_alerts((10, "01-01")) == []
    assert process_and_read_alerts((9, "03-01")) == [(10, 9)]
    assert process_and_read_alerts((20, "02-01")) == [(20, 9)]
    assert process_and_read_alerts((8, "02-01 12:00")) == [(10, 8)]


def test_late_price_lookback_reads_only_affected_series(deliver):
    history = [
        build.price(product_id, month, f"0{month}-01")
        for product_id in "ab"
        for month in (1, 2, 3, 4)
    ]
    store = deliver(prices.maintain_price_drop_alerts, prices=history)
    late_day = utc_timestamp("02-15").date()
    late_series_df = (
        store.read(prices.LATEST_COMPETITOR_CLOSES)
        .filter("product_id = 'a'")
        .select(SERIES_KEYS)
    )
    closes_df = prices.read_closes_with_lookback(
        store, late_series_df.withColumn("first_day", lit(late_day)), late_day
    )
    assert values(closes_df, "product_id", "price") == [("a", 2), ("a", 3), ("a", 4)]


@pytest.mark.parametrize("published", [False, True])
def test_daily_aggregates_count_observations_exactly_once_after_restart(
    deliver, stop_at_commit, published
):
    def build_price_rows(*amounts):
        return [build.price("a", amount, "03-01", in_stock=None) for amount in amounts]

    with stop_at_commit(published=published):
        deliver(prices.maintain_category_daily, prices=build_price_rows(2, 2))
    store = deliver(prices.maintain_category_daily, prices=build_price_rows(2, 5))
    assert values(
        store.read(prices.CATEGORY_DAILY), "n_observations", "n_out", "mean_price"
    ) == [(2, 0, 3.5)]


def test_error_windows_span_midnight_and_ignore_redeliveries(deliver):
    blocked_response = build.response("1", None, "05-02", status=429)
    deliver(monitoring.maintain_error_rates, responses=[blocked_response])
    store = deliver(
        monitoring.maintain_error_rates,
        responses=[blocked_response, build.response("1", None, "05-01 23:59:59")],
    )
    assert values(
        store.read(monitoring.ERROR_RATES),
        "window_start",
        "n_responses",
        "n_blocked",
        "alarm",
    ) == [
        (utc_timestamp("05-01 23:45"), 1, 0, False),
        (utc_timestamp("05-01 23:50"), 2, 1, False),
        (utc_timestamp("05-01 23:55"), 2, 1, False),
        (utc_timestamp("05-02"), 1, 1, True),
    ]


def test_late_failure_merges_two_incidents(deliver):
    failures = [
        build.response("1", None, ts, status=404)
        for ts in ("05-01 23:00", "05-03 05:00", "05-03 04:00")
    ]
    store = deliver(monitoring.maintain_incidents, responses=failures[:2])
    assert values(store.read(monitoring.INCIDENTS), "n_failures") == [1, 1]
    store = deliver(monitoring.maintain_incidents, responses=failures[1:])
    assert values(store.read(monitoring.INCIDENTS)) == [
        ("1", utc_timestamp("05-01 23:00"), utc_timestamp("05-03 05:00"), 3, 3)
    ]


def test_late_edit_does_not_overwrite_newer_edit(deliver):
    deliver(
        edits.apply_edit_stream,
        product_edits=[build.edit("a", "set_url", "05-02", None)],
    )
    late_edits = [
        build.edit("a", "set_url", "05-01", "old"),
        build.edit("b", "deactivate", "05-01"),
    ]
    store = deliver(edits.apply_edit_stream, product_edits=late_edits)
    assert values(store.read(PRODUCTS), "product_id", "url", "active") == [
        ("a", None, True),
        ("b", "x-1000002", False),
    ]


def test_url_checks_converge_regardless_of_stream_arrival_order(deliver):
    def process_and_read_verdicts(product_edits, responses):
        store = deliver(
            edits.maintain_url_checks, product_edits=product_edits, responses=responses
        )
        return values(store.read(edits.URL_CHECKS), "verdict")

    url_edit = build.edit("a", "set_url", "05-01 23:00", "x-1000009")
    assert process_and_read_verdicts(
        [url_edit], [build.response("1000009", None, "05-03 23:00:01")]
    ) == ["not_fetched"]
    assert process_and_read_verdicts(
        [], [build.response("1000009", None, "05-03 23:00")]
    ) == ["works"]
    assert process_and_read_verdicts(
        [url_edit], [build.response("1000009", None, "05-01 23:00", status=None)]
    ) == ["fails"]


def test_next_day_alert_uses_downward_corrected_closing_price(deliver):
    for amount, ts in [(10, "01-01 03:00"), (8, "01-01 12:00"), (7, "01-02 03:00")]:
        store = deliver(
            prices.maintain_price_drop_alerts, prices=[build.price("a", amount, ts)]
        )
    assert values(store.read(prices.PRICE_DROP_ALERTS), "old_price", "new_price") == [
        (8, 7)
    ]
