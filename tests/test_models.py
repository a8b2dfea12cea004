"""Tests for models against exact solutions, simulated effects and held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, explode, lit, timestamp_seconds

from shelfledger.models.categories import classify_products
from shelfledger.models.fixed_effects import fixed_effects_price_index
from shelfledger.models.forecast import forecast_prices
from shelfledger.models.reactions import estimate_competitor_reactions
from shelfledger.models.regular_prices import detect_regular_price_breaks
from shelfledger.models.stockouts import predict_stockout_risk
from shelfledger.models.styles import segment_by_style
from shelfledger.operators.availability import approx_tracked_products
from shelfledger.operators.closes import daily_closes, weekly_closes
from shelfledger.plans import estimates_sql
from shelfledger.plans.period import FORECAST_START, RISK_WEEK_START
from shelfledger.sources.tables import read_table
from tests import builders as build
from tests.builders import utc_timestamp, create_df, values
from tests.compare import assert_same_rows, run_sql

MONDAY = utc_timestamp("01-06 03:00")


@pytest.fixture
def products(spark, sample_dir):
    return read_table(spark, sample_dir, "products")


@pytest.fixture
def prices(spark, sample_dir):
    return read_table(spark, sample_dir, "prices")


def build_daily_prices(product_id, amounts, **columns):
    return [
        build.price(product_id, amount, MONDAY + timedelta(days=day), **columns)
        for day, amount in enumerate(amounts)
    ]


def test_fixed_effects_match_ordinary_least_squares(spark):
    rng = random.Random(6)
    observations = [
        (key, week, rng.randint(100, 900) / 100)
        for key in range(12)
        for week in range(6)
        if rng.random() < 0.6
    ]
    design_matrix = np.array(
        [np.r_[np.eye(12)[key], np.eye(6)[week, 1:]] for key, week, _ in observations]
    )
    week_effects = np.linalg.lstsq(
        design_matrix, np.log([amount for *_, amount in observations]), rcond=None
    )[0][12:]
    disconnected = [(12, 8, 1), (12, 9, 2)]
    rows = [
        build.price(str(key), amount, MONDAY + timedelta(weeks=week))
        for key, week, amount in observations + disconnected
    ]
    rows.append(build.price("0", 1, MONDAY, currency="USD"))

    catalog = create_df(
        spark, "products", [build.product(str(key)) for key in range(13)]
    )
    price_index = values(
        fixed_effects_price_index(
            catalog, weekly_closes(create_df(spark, "prices", rows))
        )
    )
    assert [row[-1] for row in price_index] == pytest.approx(
        [100, *100 * np.exp(week_effects), None, None, 100]
    )
    assert sum(row[-2] for row in price_index) == len(rows)


def test_classifier_beats_majority_class_baseline(products):
    result = classify_products(products)
    predictions = result.predictions.toPandas()
    labelled = predictions[~predictions["category"].isin(["", "Skincare"])]
    assert len(predictions) == products.count() and predictions[
        "is_labelled"
    ].sum() == len(labelled)
    assert set(predictions["predicted"]) <= set(labelled["category"])
    assert result.scores["held_out_accuracy"] == pytest.approx(
        (labelled["predicted"] == labelled["category"]).mean()
    )
    assert (
        result.scores["held_out_accuracy"]
        > result.scores["commonest_category_share"] + 0.6
    )


@pytest.mark.parametrize(
    ("categories", "expected"),
    [
        (["Soap", ""], [None, "Soap"]),
        (["Soap", "Gel", "Skincare"], ["Gel", "Soap", "Gel"]),
    ],
)
def test_product_label_does_not_leak_into_its_own_prediction(
    spark, categories, expected
):
    rows = [
        build.product(str(key), category=name, product=name, brand="")
        for key, name in enumerate(categories)
    ]
    actual = values(
        classify_products(create_df(spark, "products", rows)).predictions,
        "product_id",
        "predicted",
    )
    assert [predicted for _, predicted in actual] == expected


def test_forecast_beats_last_price_baseline_without_lookahead(prices, sample_dir):
    result = forecast_prices(prices, FORECAST_START)
    assert_same_rows(
        result.predictions.drop("forecast"),
        run_sql(estimates_sql.FORECAST_DAYS, sample_dir),
    )
    assert all(
        0 < forecast < math.inf for forecast in values(result.predictions, "forecast")
    )
    assert result.scores["error"] < 0.6 * result.scores["last_price_error"]

    history_only_result = forecast_prices(
        prices.where(col("scraped_at") < utc_timestamp("04-14")), FORECAST_START
    )
    assert_same_rows(
        history_only_result.predictions.drop("actual"),
        result.predictions.drop("actual"),
    )


@pytest.mark.parametrize("history", [[4], [4] * 30 + [400], [2] * 20 + [4] * 10])
def test_forecast_with_short_history_uses_last_valid_price(spark, history):
    start = MONDAY.date() + timedelta(days=len(history))
    forecasts = forecast_prices(
        create_df(spark, "prices", build_daily_prices("a", history)), start
    ).predictions
    assert values(forecasts, "forecast") == pytest.approx([4] * 14)


def test_forecast_uses_full_price_history(spark):
    """A promotion has just started, and the previous one ended 500 days ago."""
    history = ([10] * 25 + [7] * 7) * 3 + [10] * 500 + [7]
    start = MONDAY.date() + timedelta(days=len(history))
    rows = build_daily_prices("a", history)
    full_forecast, recent_forecast = (
        forecast_prices(create_df(spark, "prices", train_rows), start).predictions
        for train_rows in (rows, rows[100:])
    )
    assert (
        max(values(recent_forecast, "forecast")) == pytest.approx(7)
        and max(values(full_forecast, "forecast")) > 9
    )


def test_old_stockouts_increase_risk(spark):
    def build_listing_rows(product_id, is_out_of_stock):
        return [
            row | {"in_stock": not is_out_of_stock(day)}
            for day, row in enumerate(build_daily_prices(product_id, [1] * 700))
        ]

    rows = build_listing_rows(
        "long ago", lambda day: day < 200 and day % 9 == 1
    ) + build_listing_rows("never", lambda day: False)
    rows += build_listing_rows("often", lambda day: day % 9 == 1)
    result = predict_stockout_risk(
        create_df(spark, "prices", rows), MONDAY.date() + timedelta(days=700)
    )
    risks = dict(values(result.predictions, "product_id", "risk"))
    assert risks["never"] < risks["long ago"] / 2 < risks["often"] / 2


def test_stockout_risk_ranks_listings_without_lookahead(prices, sample_dir):
    result = predict_stockout_risk(prices, RISK_WEEK_START)
    assert_same_rows(
        result.predictions.drop("risk"),
        run_sql(estimates_sql.STOCKOUT_OUTCOMES, sample_dir),
    )
    positive_scores, negative_scores = (
        np.array(values(result.predictions.where(predicate), "risk"))
        for predicate in ("ran_out", "NOT ran_out")
    )
    assert result.scores["area_under_roc"] == pytest.approx(
        (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    )
    assert result.scores["area_under_roc"] > 0.6

    history_only_result = predict_stockout_risk(
        prices.where(col("scraped_at") < utc_timestamp("04-24")), RISK_WEEK_START
    )
    assert_same_rows(
        history_only_result.predictions.drop("ran_out"),
        result.predictions.drop("ran_out"),
    )


def test_stockout_risk_without_training_data(spark):
    result = predict_stockout_risk(
        create_df(spark, "prices", build_daily_prices("a", [1])), date(2025, 1, 7)
    )
    assert values(result.predictions, "risk", "ran_out") == [(0.5, None)]
    assert result.scores == {"area_under_roc": None}


def test_segments_explain_most_pricing_style_variance(prices, sample_dir):
    result = segment_by_style(daily_closes(prices))
    assert_same_rows(
        result.series.drop("segment"), run_sql(estimates_sql.PRICING_STYLES, sample_dir)
    )
    features = result.series.toPandas().set_index("segment")[
        ["change_rate", "low_share"]
    ]
    within_cluster_sse = (
        ((features - features.groupby("segment").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse < 0.1 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert values(result.segments, "segment") == [0, 1, 2, 3]


def test_identical_pricing_styles_share_a_segment(spark):
    closes = daily_closes(
        create_df(
            spark,
            "prices",
            build_daily_prices("a", [1] * 30)
            + build_daily_prices("b", [2] * 30)
            + build_daily_prices("short", [1, 2]),
        )
    )
    assert values(segment_by_style(closes).series, "product_id", "segment") == [
        ("a", 0),
        ("b", 0),
    ]


def test_price_breaks_exclude_temporary_changes(spark):
    histories = {
        "rise": [5] * 40 + [5.1] * 60,
        "cut": [10] * 40 + [7] * 60,
        "steps": [10] * 30 + [12] * 30 + [13] * 40,
        "rise after a promotion": [10] * 40 + [7] * 7 + [11] * 50,
        "rise during a promotion": [10] * 40 + [7] * 3 + [7.7] * 4 + [11] * 50,
        "promotions": [7] * 14 + ([10] * 21 + [7] * 14) * 3,
        "errors": [10] * 30 + [1000, 0, 0.1] + [10] * 30 + [1000],
        "blip": [10] * 40 + [10.5] * 3 + [10] * 40,
        "single close": [10],
        "sixfold": [2] * 80 + [12] * 20,
    }
    closes = daily_closes(
        create_df(
            spark,
            "prices",
            [
                row
                for key in histories
                for row in build_daily_prices(key, histories[key])
            ],
        )
    )
    day_offset = datediff("day", lit(MONDAY.date()))
    assert values(
        detect_regular_price_breaks(closes),
        "product_id",
        day_offset,
        "old_price",
        col("new_price").cast("double"),
    ) == [
        ("cut", 40, 10, 7),
        ("rise", 40, 5, 5.1),
        ("rise after a promotion", 47, 10, 11),
        ("rise during a promotion", 43, 10, 11),
        ("sixfold", 80, 2, 12),
        ("steps", 30, 10, 12),
        ("steps", 60, 12, 13),
    ]


def test_break_detection_is_robust_to_daily_price_noise(spark):
    rng = random.Random(7)
    rows = []
    for key in range(100):
        levels = [10] * 60 + [10.7 if key < 50 else 10] * 60
        rows += build_daily_prices(
            str(key), [level * rng.uniform(0.96, 1.04) for level in levels]
        )
    breaks = values(
        detect_regular_price_breaks(daily_closes(create_df(spark, "prices", rows))),
        "product_id",
        "day",
    )
    true_positives = {
        key
        for key, day in breaks
        if int(key) < 50 and abs((day - MONDAY.date()).days - 60) <= 3
    }
    assert len(true_positives) >= 48 and len(breaks) - len(true_positives) <= 2


def test_break_detection_is_robust_to_promotions_outliers_and_gaps(spark):
    rng = random.Random(11)
    rows = []
    true_break_days = {}
    for key in map(str, range(400)):
        true_break_days[key], change = rng.randrange(21, 100), rng.choice(
            [-1, 1]
        ) * rng.uniform(0.02, 0.2)
        cycle_days, promo_days, phase = (
            rng.choice([21, 28, 42, 1000]),
            rng.choice([7, 7, 14]),
            rng.randrange(42),
        )
        base_price, discount = rng.uniform(2, 30), rng.choice(
            [0.1, 0.2, 0.25, 0.33, 0.5]
        )
        is_promoted = [
            (day + phase) % cycle_days < min(promo_days, cycle_days // 2)
            for day in range(120)
        ]
        amounts = [
            base_price
            * (1 + change * (day >= true_break_days[key]))
            * (1 - discount * is_promoted[day])
            for day in range(120)
        ]
        amounts = [
            amount * 100 if rng.random() < 0.003 else amount for amount in amounts
        ]
        rows += [row for row in build_daily_prices(key, amounts) if rng.random() > 0.05]
    breaks = values(
        detect_regular_price_breaks(daily_closes(create_df(spark, "prices", rows))),
        "product_id",
        "day",
    )
    true_positives = {
        key
        for key, day in breaks
        if abs((day - MONDAY.date()).days - true_break_days[key]) <= 3
    }
    assert len(true_positives) >= 0.9 * len(true_break_days) and len(
        true_positives
    ) >= 0.9 * len(breaks)


@pytest.mark.parametrize(
    ("retailers", "response"), [("xy", 0.5), ("x", 0.5), ("xy", 0)]
)
def test_reaction_estimates_with_uniform_pricing_across_retailers(
    spark, retailers, response
):
    """A cost shock passes through to all prices over two weeks, so its second week mimics a reaction to its first."""
    rng = np.random.default_rng(12)
    catalog, rows = [], []
    for category in map(str, range(80)):
        cost_shocks, own_shocks = rng.normal(0, 0.008, (2, 60))
        cost_changes = 0.6 * (cost_shocks + np.r_[0, cost_shocks[:-1]])
        competitor_changes = cost_changes + np.r_[0, 0, response * own_shocks[:-2]]
        changes_by_product = {"own": cost_changes + own_shocks} | {
            f"rival {n}": competitor_changes + rng.normal(0, 0.001, 60)
            for n in range(4)
        }
        for name, log_changes in changes_by_product.items():
            key = f"{category} {name}"
            catalog.append(
                build.product(
                    key,
                    category=category,
                    type="own" if name == "own" else "competitor",
                )
            )
            for week, amount in enumerate(500 * np.exp(log_changes.cumsum())):
                rows += [
                    build.price(
                        key, amount, MONDAY + timedelta(weeks=week), retailer=retailer
                    )
                    for retailer in retailers
                ]

    estimates = estimate_competitor_reactions(
        create_df(spark, "products", catalog),
        daily_closes(create_df(spark, "prices", rows)),
    )
    estimates = estimates.toPandas().sort_values("weeks_after")
    assert set(estimates["design"]) == {"timing"}
    assert list(estimates["response"]) == pytest.approx(
        [0, response, response, response], abs=0.1
    )
    assert list(estimates["placebo"]) == pytest.approx([0] * 4, abs=0.15)
    assert estimates["naive_response"].iloc[0] > 0.15


@pytest.mark.parametrize("response", [0, 0.5])
def test_reaction_estimates_control_for_cost_shocks(spark, response):
    """Cost shocks affect the own brand immediately and competitors two weeks later, which mimics a reaction."""
    rng = np.random.default_rng(8)
    catalog, rows = [], []
    for category in "abcdef":
        catalog += [
            build.product(
                f"{category} {product_type}", category=category, type=product_type
            )
            for product_type in ("own", "competitor")
        ]
        cost_shocks = rng.normal(0, 0.01, 30)
        for retailer in "vwxyz":
            own_shocks = rng.normal(0, 0.01, 30)
            changes_by_type = {
                "own": cost_shocks + own_shocks,
                "competitor": np.r_[0, 0, (cost_shocks + response * own_shocks)[:-2]],
            }
            for product_type, log_changes in changes_by_type.items():
                for week, amount in enumerate(500 * np.exp(log_changes.cumsum())):
                    scraped_at = MONDAY + timedelta(weeks=week)
                    rows.append(
                        build.price(
                            f"{category} {product_type}",
                            amount,
                            scraped_at,
                            retailer=retailer,
                        )
                    )

    estimates = estimate_competitor_reactions(
        create_df(spark, "products", catalog),
        daily_closes(create_df(spark, "prices", rows)),
    )
    estimates = estimates.toPandas().sort_values("weeks_after")
    assert list(estimates["response"]) == pytest.approx(
        [0, response, response, response], abs=0.1
    )
    assert (estimates["std_error"] < 0.05).all()
    assert estimates["naive_response"].iloc[1] > response + 0.15


def test_approx_product_counts_are_exact_on_sample_data(prices, sample_dir):
    assert_same_rows(
        approx_tracked_products(prices),
        run_sql(estimates_sql.TRACKED_PRODUCTS, sample_dir),
    )


def test_approx_product_counts_beyond_sketch_size_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    day = explode(lit([0, 29, 30])).alias("day")
    price_log = (
        spark.range(100_000)
        .select("id", day)
        .select(
            (col("id") + col("day") * 1000).cast("string").alias("product_id"),
            lit("Zed").alias("retailer"),
            lit(True).alias("in_stock"),
            timestamp_seconds(col("day") * 86_400).alias("scraped_at"),
        )
    )
    counts = values(
        approx_tracked_products(price_log),
        "day",
        "approx_products",
        "approx_products_out",
    )
    assert [row[1] for row in counts] == pytest.approx(
        [100_000, 129_000, 101_000], rel=0.03
    )
    assert {row[2] for row in counts} == {0}
    counts_with_duplicates = approx_tracked_products(
        price_log.union(price_log).repartition(3)
    )
    assert (
        values(counts_with_duplicates, "day", "approx_products", "approx_products_out")
        == counts
    )
