"""Tests that streaming results do not depend on micro-batch boundaries, row order or redelivery."""

import random

import pytest

from shelfledger.plans import collection_sql, price_log_sql, streams_sql
from shelfledger.sources.tables import PRICES, PRODUCTS
from shelfledger.streaming import edits, ingest, monitoring, prices
from shelfledger.streaming.deliveries import read_landing_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_landing_file, create_store, reopen_store, write_tables
from tests.compare import assert_same_rows, run_sql

INGESTED_WITHOUT_IDS_SQL = (
    f"SELECT * EXCLUDE (id) FROM ({collection_sql.COLLECTED_PRICES})"
)

STREAM_CASES = [
    (ingest.ingest_responses, ["responses"], PRICES, INGESTED_WITHOUT_IDS_SQL),
    (
        prices.maintain_latest_prices,
        ["prices"],
        prices.LATEST_PRICES,
        price_log_sql.LATEST_PRICES,
    ),
    (
        prices.maintain_price_drop_alerts,
        ["prices"],
        prices.PRICE_DROP_ALERTS,
        streams_sql.PRICE_DROP_ALERTS,
    ),
    (
        prices.maintain_category_daily,
        ["prices"],
        prices.CATEGORY_DAILY,
        streams_sql.CATEGORY_DAILY,
    ),
    (
        monitoring.maintain_error_rates,
        ["responses"],
        monitoring.ERROR_RATES,
        streams_sql.ERROR_RATES,
    ),
    (
        monitoring.maintain_incidents,
        ["responses"],
        monitoring.INCIDENTS,
        streams_sql.FAILURE_INCIDENTS,
    ),
    (edits.apply_edit_stream, ["product_edits"], PRODUCTS, streams_sql.EDITED_CATALOG),
    (
        edits.maintain_url_checks,
        ["product_edits", "responses"],
        edits.URL_CHECKS,
        streams_sql.URL_FIX_CHECKS,
    ),
]


@pytest.mark.parametrize(
    ("job", "inputs", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_out_of_order_and_duplicate_rows_match_reference_sql(
    spark, tmp_path, job, inputs, table, sql
):
    rng = random.Random(9)
    tables = generate_edge_case_tables(seed=2)
    for name in inputs:
        rows = rng.sample(tables[name], len(tables[name]))
        for batch_index in range(3):
            write_landing_file(
                tmp_path / name, name, rows[batch_index::3] + rng.sample(rows, 10)
            )

    store = create_store(spark, tmp_path, tables["products"])
    job(
        *[
            read_landing_stream(spark, tmp_path / name, name, max_files_per_batch=1)
            for name in inputs
        ],
        store.root,
    )

    assert reopen_store(store).version == store.version + 3
    expected = run_sql(sql, write_tables(tmp_path / "whole", **tables))
    assert_same_rows(
        reopen_store(store).read(table).select(expected.column_names), expected
    )
