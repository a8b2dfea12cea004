"""Tests that promotion flags and weekly regular prices are independent of Arrow batch boundaries."""

import random
from datetime import date, timedelta
from statistics import median

import pytest

from shelfledger.models.regular_prices import mark_promotions, weekly_regular_prices
from tests.builders import values

SERIES = [("a", "x"), ("a", "y"), ("a", None), ("b", "x"), ("c", "x")]


def flag_prices_reference(points):
    def compute_inlier_score(index, pence):
        neighbors = [
            other
            for _, other in points[max(index - 6, 0) : index]
            + points[index + 1 : index + 7]
        ]
        return sum(
            1 if pence <= 5 * other and other <= 5 * pence else -1
            for other in neighbors
        )

    inliers = [
        point
        for index, point in enumerate(points)
        if compute_inlier_score(index, point[1]) >= 0
    ]
    for day, pence in inliers:
        higher_price_offsets = [
            (other_day - day).days
            for other_day, other in inliers
            if pence < other * 0.92
        ]
        higher_before = any(-28 <= offset < 0 for offset in higher_price_offsets)
        higher_after = any(0 < offset <= 28 for offset in higher_price_offsets)
        near_start = (day - inliers[0][0]).days < 14
        near_end = (inliers[-1][0] - day).days < 14
        yield day, pence, (higher_before and (higher_after or near_end)) or (
            higher_after and near_start
        )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_matches_reference_across_batch_sizes_without_window_functions(
    spark, configure, capsys, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(5)
    rows = []
    expected_flags = set()
    expected_weekly = set()
    for key, size in zip(SERIES, (100, 40, 15, 2, 1)):
        days = [
            date(1969, 11, 1) + timedelta(offset)
            for offset in sorted(rng.sample(range(150), size))
        ]
        amounts = (
            rng.choices([100, 101, 104, 92, 70, 9900], [9, 9, 1, 2, 2, 1], k=size)
            if size != 2
            else [1, 100]
        )
        rows += [(*key, day, pence) for day, pence in zip(days, amounts)]
        regular_prices_by_week = {}
        for day, pence, is_promotion in flag_prices_reference(list(zip(days, amounts))):
            expected_flags.add((*key, "GBP", day, pence, is_promotion))
            if not is_promotion:
                regular_prices_by_week.setdefault(
                    day - timedelta(day.weekday()), []
                ).append(pence)
        medians = list(map(median, regular_prices_by_week.values()))
        expected_weekly |= {
            (*key, "GBP", *week)
            for week in zip(regular_prices_by_week, medians, [None, *medians])
        }

    closes = spark.createDataFrame(
        rows[::-1], "product_id string, retailer string, day date, pence int"
    )
    closes = closes.selectExpr(
        "* EXCEPT (pence)",
        "'GBP' AS currency",
        "CAST(pence / 100 AS decimal(8,2)) AS price",
    )
    assert set(values(mark_promotions(closes))) == expected_flags
    assert set(values(weekly_regular_prices(closes))) == expected_weekly
    mark_promotions(closes).explain()
    assert "Window" not in capsys.readouterr().out
