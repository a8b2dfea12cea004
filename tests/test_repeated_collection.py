"""Tests for repeated batch and streaming collection of a run, and for the live views over the result."""

import time
from datetime import datetime, timedelta, timezone

import pytest
from shelfledger.jobs.collection import (
    MISSED_PRODUCTS,
    RUNS,
    UNAPPLIED_PRICES,
    collect_prices,
)
from shelfledger.jobs.collectors import ApiCollector
from shelfledger.jobs.live_views import LiveViews
from shelfledger.sources.tables import PRICES, PRODUCTS
from shelfledger.streaming.deliveries import read_landing_stream
from shelfledger.streaming.ingest import get_selected_responses_table, ingest_responses
from tests import builders as build
from tests.builders import (
    utc_timestamp,
    create_df,
    write_landing_file,
    create_store,
    reopen_store,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    products = [
        build.product(product_id, url=f"x-100000{index}")
        for index, product_id in enumerate("abc", 1)
    ]
    return create_store(
        spark, tmp_path, products, [build.price("a", 5, "04-30", id=100)]
    )


@pytest.fixture
def collect(spark, store):
    def run_collection(rows, **options):
        return collect_prices(
            reopen_store(store),
            [ApiCollector(create_df(spark, "responses", rows))],
            **options,
        )

    return run_collection


@pytest.fixture
def ingest(spark, store, tmp_path):
    def run_ingestion(rows):
        write_landing_file(tmp_path / "landing", "responses", rows)
        ingest_responses(
            read_landing_stream(spark, tmp_path / "landing", "responses"), store.root
        )

    return run_ingestion


def build_offer_response(part_suffix, offer_price, run_ts="05-01"):
    return build.response(
        f"100000{part_suffix}", build.response_body(offer_price), run_ts
    )


def read_price_log(store):
    return values(reopen_store(store).read(PRICES), "id", "product_id", "price")


def test_stores_late_response_and_reports_conflict(store, collect, ingest):
    initial_responses = [build_offer_response(1, "1")]
    assert values(collect(initial_responses).missed, "product_id", "reason") == [
        ("b", "no_data"),
        ("c", "no_data"),
    ]

    all_responses = [
        *initial_responses,
        build_offer_response(1, "9"),
        build_offer_response(2, "2"),
        build_offer_response(3, None),
    ]
    rerun_result = collect(all_responses)
    assert values(
        rerun_result.runs, "outcome", "n_priced", "n_stored", "n_conflicts"
    ) == [("inserted", 2, 1, 1)]
    assert values(
        rerun_result.unapplied, "product_id", "reason", "price", "stored_id"
    ) == [("a", "conflict", 9, 101)]
    assert values(rerun_result.missed, "product_id", "reason") == [("c", "no_price")]

    for revisit in (False, True):
        assert values(
            collect(all_responses, revisit=revisit).runs, "outcome", "n_stored"
        ) == [("already_stored", 0)]
    ingest(all_responses)
    assert read_price_log(store) == [(100, "a", 5), (101, "a", 1), (102, "b", 2)]
    assert values(reopen_store(store).read(RUNS), "outcome", "n_stored") == [
        ("inserted", 2)
    ]
    assert values(reopen_store(store).read(UNAPPLIED_PRICES), "reason") == ["conflict"]


def test_batch_collection_after_streaming_inserts_only_missing_prices(
    store, collect, ingest
):
    responses = [build_offer_response(1, "1"), build_offer_response(2, "2")]
    ingest(responses[:1])
    assert values(collect(responses).runs, "n_stored", "n_conflicts") == [(1, 0)]
    ingest(responses)
    assert read_price_log(store) == [(100, "a", 5), (101, "a", 1), (102, "b", 2)]


def test_decodes_and_rewrites_reports_only_for_runs_with_new_input(store, collect):
    initial_responses = [
        build_offer_response(1, "1"),
        build_offer_response(1, None, "05-02"),
    ]
    collect(initial_responses)
    report_files = set(reopen_store(store).read(MISSED_PRODUCTS).inputFiles())

    (collector,) = collect(
        [*initial_responses, build_offer_response(1, "3", "05-03")]
    ).collectors
    assert values(collector.responses, "run_ts") == [utc_timestamp("05-03")]
    assert report_files < set(reopen_store(store).read(MISSED_PRODUCTS).inputFiles())


def test_skips_stored_run_without_recorded_products(spark, store, collect):
    unversioned_run = {
        "source": "api",
        "retailer": "Varnwick",
        "run_ts": utc_timestamp("05-01"),
        "outcome": "inserted",
    }
    with store.transaction():
        store.replace(RUNS, spark.createDataFrame([unversioned_run], RUNS.schema))
    assert values(
        collect([build_offer_response(1, "1")], revisit=True).runs, "outcome"
    ) == ["already_stored"]
    assert read_price_log(store) == [(100, "a", 5)]


def test_dry_run_reports_do_not_reparse_responses(collect, capsys):
    dry_run_result = collect([build_offer_response(1, "1")], dry_run=True)
    for report_df in (
        dry_run_result.runs,
        dry_run_result.missed,
        dry_run_result.unapplied,
    ):
        report_df.explain(extended=True)
    assert "body" not in capsys.readouterr().out


def test_late_response_does_not_rewrite_state_of_other_products(store, ingest):
    responses = [build_offer_response(1, "1"), build_offer_response(2, "2")]
    responses_table = get_selected_responses_table("Varnwick")
    ingest(responses)
    files_before = {
        table.name: set(reopen_store(store).read(table).inputFiles())
        for table in (responses_table, PRICES)
    }
    ingest([responses[0], build_offer_response(3, "3")])
    for table in (responses_table, PRICES):
        files_after = set(reopen_store(store).read(table).inputFiles())
        assert files_before[table.name] < files_after
        assert values(
            store.spark.read.parquet(*files_after - files_before[table.name]),
            "product_id",
        ) == ["c"]


def test_price_history_window_defaults_to_query_time(spark, tmp_path):
    expiry = datetime.now(timezone.utc) + timedelta(seconds=6)
    LiveViews(
        create_store(
            spark,
            tmp_path,
            [build.product("a")],
            [build.price("a", 1, expiry - timedelta(days=90))],
        )
    )
    assert (
        spark.table("price_history").count() == 1 or datetime.now(timezone.utc) > expiry
    )
    time.sleep(max((expiry - datetime.now(timezone.utc)).total_seconds(), 0))
    assert spark.table("price_history").count() == 0
