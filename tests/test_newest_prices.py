"""Tests for selecting the latest row per product without sorting the price log."""

from datetime import datetime, timezone
from itertools import combinations, product

from shelfledger.operators.views import latest_price_rows
from tests import builders as build
from tests.builders import utc_timestamp, create_df
from tests.compare import assert_same_rows


def test_latest_row_is_selected_by_timestamp_then_id_at_boundary_values(spark, capsys):
    min_ts, max_ts = (
        datetime(year, 6, 1, tzinfo=timezone.utc) for year in (1700, 9999)
    )
    timestamps = [
        min_ts,
        utc_timestamp("01-01"),
        utc_timestamp("01-01 00:00:00.000001"),
        max_ts,
        None,
    ]
    rows = []
    for key, pair in enumerate(
        combinations(product(timestamps, [None, -(2**63), 0, 2**63 - 1]), 2)
    ):
        rows += [
            build.price(str(key), 2 - i, scraped_at, id=row_id)
            for i, (scraped_at, row_id) in enumerate(pair)
        ]

    actual = latest_price_rows(create_df(spark, "prices", rows))
    actual.explain()
    plan = capsys.readouterr().out
    assert plan.rfind("HashAggregate") > plan.rfind(
        "Sort "
    ), "the log must be reduced before anything is sorted"
    assert_same_rows(actual, build.to_arrow_table("prices", rows[1::2]))
