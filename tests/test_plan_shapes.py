"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from shelfledger.operators.skew import MIN_HOT_ROWS_SETTING
from shelfledger.plans import collection, market, price_log, series


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(report):
        report(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_nodes(plan, name_pattern):
    """Return the detail block of each plan node whose name matches the regex."""
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?(?=\n\n)", plan, re.DOTALL | re.MULTILINE
    )


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (price_log.latest_prices, "EqualTo(active,true)"),
        (price_log.price_history, "GreaterThan(scraped_at"),
        (price_log.missing_products, "EqualTo(retailer,Varnwick)"),
        (price_log.run_coverage, "LessThan(scraped_at"),
        (series.price_trends, "GreaterThanOrEqual(scraped_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, report, pushed):
    assert any(
        pushed in scan for scan in get_plan_nodes(plan_of(report), "Scan parquet")
    )


def test_response_lookup_prunes_body_column(plan_of):
    assert "body" not in plan_of(collection.response_lookup)


@pytest.mark.parametrize(
    "report",
    [
        collection.response_entries,
        collection.offer_prices,
        collection.promotions,
        collection.stock_status,
    ],
)
def test_response_body_is_parsed_once_and_never_shuffled(plan_of, report):
    plan = plan_of(report)
    assert plan.count("parseJson") == 1
    assert get_plan_nodes(plan, "Exchange") and not any(
        "body" in exchange for exchange in get_plan_nodes(plan, "Exchange")
    )


@pytest.mark.parametrize(
    "report",
    [
        collection.response_lookup,
        collection.collection_rejects,
        collection.daily_dry_run,
        series.prices_as_of,
    ],
)
def test_no_nested_loop_joins_or_python_udfs(plan_of, report):
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan_of(report))


@pytest.mark.parametrize(
    "report",
    [
        series.daily_price_grid,
        series.rolling_price_stats,
        series.inferred_markdowns,
        series.price_trends,
        series.price_changes,
        series.stockout_spells,
        series.weekly_price_bars,
        market.retailer_price_spread,
    ],
)
def test_series_reports_shuffle_price_log_once(plan_of, report):
    assert len(get_plan_nodes(plan_of(report), "Exchange")) == 1


@pytest.mark.parametrize(
    ("report", "n_exchanges"),
    [
        (series.daily_price_grid, 2),
        (series.price_changes, 2),
        (series.stockout_spells, 4),
    ],
)
def test_skew_handling_adds_shuffles_only_for_hot_keys(
    plan_of, configure, report, n_exchanges
):
    configure({MIN_HOT_ROWS_SETTING: 0, "spark.sql.shuffle.partitions": 16})
    plan = plan_of(report)
    assert len(get_plan_nodes(plan, "Exchange")) == n_exchanges
    assert (
        sum(
            "NOT" in node and "xxhash64" in node
            for node in get_plan_nodes(plan, "Filter")
        )
        == 1
    )


@pytest.mark.parametrize(
    "report", [collection.collection_rejects, collection.missed_products]
)
def test_failure_reports_do_not_cross_join_runs_and_products(plan_of, report):
    (join,) = get_plan_nodes(plan_of(report), r"\w+Join")
    assert "part_number" in join and "run_ts" not in join


def test_latest_prices_uses_partial_aggregation_before_shuffle(plan_of):
    assert "partial_max(" in plan_of(price_log.latest_prices)
