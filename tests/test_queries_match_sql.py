"""Compare each named query with its reference SQL, where it has one, using DuckDB.

Each query runs on the sample tables, on edge-case tables with hot key splitting forced, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfledger.cli import get_named_queries
from shelfledger.operators.skew import MIN_HOT_ROWS_SETTING
from shelfledger.plans import (
    batches,
    batches_sql,
    catalog,
    catalog_sql,
    collection,
    collection_sql,
    live_views_sql,
    market,
    market_sql,
    price_log,
    price_log_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql

QUERIES = [
    (price_log.store_setup, price_log_sql.STORED_LOG_TOTALS),
    (price_log.latest_prices, price_log_sql.LATEST_PRICES),
    (price_log.price_history, price_log_sql.PRICE_HISTORY),
    (price_log.live_views, live_views_sql.VIEWS_BY_STAGE),
    (price_log.price_history_export, price_log_sql.EXPORTED_HISTORY_POINTS),
    (price_log.missing_products, price_log_sql.MISSING_PRODUCTS),
    (price_log.run_coverage, price_log_sql.RUN_COVERAGE),
    (price_log.price_outliers, price_log_sql.PRICE_OUTLIERS),
    (price_log.price_log_dedup, price_log_sql.REMOVED_DUPLICATES),
    (price_log.price_log_archive, price_log_sql.ARCHIVE_TOTALS),
    (catalog.active_products, catalog_sql.ACTIVE_PRODUCTS),
    (catalog.part_numbers, catalog_sql.PART_NUMBERS),
    (catalog.catalog_csv_scan, catalog_sql.CATALOG_CSV_SCAN),
    (catalog.catalog_clean, catalog_sql.CATALOG_CLEAN),
    (catalog.seed_preview, catalog_sql.SEED_PREVIEW),
    (catalog.seed_catalog, catalog_sql.SEEDED_CATALOG),
    (catalog.catalog_history, catalog_sql.CATALOG_HISTORY),
    (catalog.catalog_upsert, catalog_sql.UPSERTED_CATALOG),
    (catalog.catalog_set_url, catalog_sql.CATALOG_WITH_NEW_URLS),
    (catalog.catalog_deactivate, catalog_sql.DEACTIVATIONS),
    (catalog.resolve_product_urls, catalog_sql.RESOLVED_URLS),
    (catalog.duplicate_product_groups, catalog_sql.DUPLICATE_PRODUCT_GROUPS),
    (catalog.merge_duplicate_products, catalog_sql.MERGED_PRODUCTS),
    (catalog.product_match_audit, collection_sql.PRODUCT_MATCH_AUDIT),
    (catalog.similar_product_names, catalog_sql.SIMILAR_PRODUCT_NAMES),
    (catalog.comparable_products, catalog_sql.COMPARABLE_PRODUCTS),
    (batches.conform_rows, batches_sql.CONFORMED_PRICES),
    (batches.constraint_violations, batches_sql.CONSTRAINT_VIOLATIONS),
    (batches.orphan_prices, batches_sql.ORPHAN_PRICES),
    (batches.assign_ids, batches_sql.ASSIGNED_IDS),
    (batches.incoming_price_check, batches_sql.INCOMING_PRICE_CHECK),
    (batches.prices_append, batches_sql.APPENDED_PRICES),
    (batches.latest_prices_refresh, batches_sql.REFRESHED_LISTING_PRICES),
    (collection.response_entries, collection_sql.RESPONSE_ENTRIES),
    (collection.offer_prices, collection_sql.OFFER_PRICES),
    (collection.response_schema_drift, collection_sql.RESPONSE_SCHEMA_DRIFT),
    (collection.response_lookup, collection_sql.RESPONSE_LOOKUP),
    (collection.price_observations, collection_sql.PRICE_OBSERVATIONS),
    (collection.run_summary, collection_sql.RUN_SUMMARY),
    (collection.missed_products, collection_sql.MISSED_PRODUCTS),
    (collection.collection_rejects, collection_sql.COLLECTION_REJECTS),
    (collection.missing_names, collection_sql.MISSING_NAMES),
    (collection.failing_products, collection_sql.FAILING_PRODUCTS),
    (collection.stock_status, collection_sql.STOCK_STATUS),
    (collection.price_report, collection_sql.PRICE_REPORT),
    (collection.promotions, collection_sql.PROMOTIONS),
    (collection.promotion_spells, collection_sql.PROMOTION_SPELLS),
    (collection.promotion_share, collection_sql.PROMOTION_SHARE),
    (collection.was_price_audit, collection_sql.WAS_PRICE_AUDIT),
    (collection.page_prices, collection_sql.PAGE_PRICES),
    (collection.daily_run, collection_sql.COLLECTED_PRICES),
    (collection.catch_up_run, collection_sql.CAUGHT_UP_PRICES),
    (collection.run_report, collection_sql.RUN_REPORT),
    (collection.daily_dry_run, collection_sql.DRY_RUN_SUMMARY),
    (collection.two_pass_run, collection_sql.TWO_PASS_PRICES),
    (collection.multi_retailer_run, collection_sql.MULTI_RETAILER_SUMMARY),
    (collection.nightly_workflow, collection_sql.LATEST_PRICES_AFTER_NIGHT),
    (series.price_changes, series_sql.PRICE_CHANGES),
    (series.price_intervals, series_sql.PRICE_INTERVALS),
    (series.daily_price_grid, series_sql.DAILY_PRICE_GRID),
    (series.weekly_price_bars, series_sql.WEEKLY_PRICE_BARS),
    (series.prices_as_of, series_sql.PRICES_AT_MONTH_ENDS),
    (series.rolling_price_stats, series_sql.ROLLING_PRICE_STATS),
    (series.inferred_markdowns, series_sql.INFERRED_MARKDOWNS),
    (series.price_trends, series_sql.PRICE_TRENDS),
    (series.stockout_spells, series_sql.STOCKOUT_SPELLS),
    (series.restock_survival, series_sql.RESTOCK_SURVIVAL),
    (series.weekly_availability, series_sql.WEEKLY_AVAILABILITY),
    (series.assortment_changes, series_sql.ASSORTMENT_CHANGES),
    (market.top_price_movers, market_sql.TOP_PRICE_MOVERS),
    (market.category_price_index, market_sql.CATEGORY_PRICE_INDEX),
    (market.price_rollup, market_sql.PRICE_ROLLUP),
    (market.approx_price_quantiles, market_sql.PRICE_QUANTILES),
    (market.frequent_price_points, market_sql.FREQUENT_PRICE_POINTS),
    (market.unit_prices, market_sql.UNIT_PRICES),
    (market.category_price_rank, market_sql.CATEGORY_PRICE_RANK),
    (market.nearest_priced_rivals, market_sql.NEAREST_PRICED_RIVALS),
    (market.own_vs_competitor, market_sql.OWN_VS_COMPETITOR),
    (market.brand_price_correlation, market_sql.BRAND_PRICE_CORRELATION),
    (market.retailer_price_spread, market_sql.RETAILER_PRICE_SPREAD),
    (market.retailer_basket_index, market_sql.RETAILER_BASKET_INDEX),
    (market.price_follow_lags, market_sql.PRICE_FOLLOW_LAGS),
    (streams.stream_latest_prices, price_log_sql.LATEST_PRICES),
    (streams.stream_price_drop_alerts, streams_sql.PRICE_DROP_ALERTS),
    (streams.stream_category_daily, streams_sql.CATEGORY_DAILY),
    (streams.stream_error_rates, streams_sql.ERROR_RATES),
    (streams.stream_failure_sessions, streams_sql.FAILURE_INCIDENTS),
    (streams.stream_catalog_edits, streams_sql.EDITED_CATALOG),
    (streams.stream_url_fix_checks, streams_sql.URL_FIX_CHECKS),
]
QUERIES_WITH_SQL = [query for query, _ in QUERIES]
QUERIES_WITHOUT_SQL = [
    query for query in get_named_queries().values() if query not in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(tables, sample_dir, tmp_path_factory):
    if tables == "sample":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp(tables),
        **(generate_edge_case_tables(seed=1) if tables == "awkward" else {})
    )


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    """Map each selected query to a Future of its result. Small queries mostly wait, so they run concurrently."""
    selected_queries = [
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    ]

    def run_query(query):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(MIN_HOT_ROWS_SETTING, 0)
        return query(session, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(selected_queries)
            if query in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query in QUERIES_WITH_SQL]
)
def test_query_matches_reference_sql(results, tables, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert (expected.num_rows == 0) == (tables == "empty")
    assert_same_rows(results[query].result(), expected)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_input_is_empty(results, tables, query):
    assert (results[query].result().num_rows == 0) == (tables == "empty")


@pytest.mark.parametrize("query", [streams.incremental_ingest])
def test_incremental_ingest_matches_batch_collection(results, data_dir, query):
    actual = results[query].result()
    expected = run_sql(collection_sql.COLLECTED_PRICES, data_dir)
    assert_same_rows(actual.drop_columns("id"), expected.drop_columns("id"))
    ids = actual["id"].to_pylist()
    assert len(set(ids)) == len(ids)
    assert min(ids, default=0) >= min(expected["id"].to_pylist(), default=0)
