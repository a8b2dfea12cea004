"""Tests that compare named queries on small edge-case inputs with hand-computed results.

Each case returns its input tables, the columns to compare, and the expected rows in sorted order.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal

import pytest

from shelfledger.cli import get_named_queries
from tests import builders as build
from tests.builders import utc_timestamp, price, product, values, write_tables

CASES = {}
HEADER = "product_id,brand,product,category,url\n"
TRACKED_PRODUCTS = [product("a", url="x-1000001"), product("b", url="x-1000002")]


def case(factory):
    CASES[factory.__name__] = factory
    return factory


def utc_date(text):
    return utc_timestamp(text).date()


def rival(key, **columns):
    return product(key, type="competitor", **columns)


def build_daily_prices(key, amounts, start="03-03", step=1, **columns):
    """Build a price row every ``step`` days from ``start`` (a Monday by default), skipping None amounts."""
    observations = [
        (amount, utc_timestamp(start) + timedelta(days=step * n))
        for n, amount in enumerate(amounts)
        if amount is not None
    ]
    return [price(key, amount, ts, **columns) for amount, ts in observations]


def build_stock_history(key, stock_flags):
    return [
        row | {"in_stock": in_stock}
        for row, in_stock in zip(
            build_daily_prices(key, [1] * len(stock_flags)), stock_flags
        )
    ]


def runs(part_number, *bodies):
    """Build one response per nightly run, starting on 1 May."""
    return [
        build.response(part_number, body, f"05-0{day}")
        for day, body in enumerate(bodies, 1)
    ]


@case
def failing_products():
    priced_body = build.response_body("1")
    unpriced_body = build.response_body(None, "1")
    responses = runs(
        "1000001", priced_body, priced_body, None, priced_body, priced_body
    )
    responses += runs("1000002", priced_body, None, None, None, unpriced_body)
    responses += runs("1000003", priced_body, priced_body, None, None, None)
    tables = {
        "products": [*TRACKED_PRODUCTS, product("c", url="x-1000003"), product("d")],
        "responses": responses,
    }
    return (
        tables,
        "*",
        [
            ("b", 3, utc_timestamp("05-02"), "no_price", utc_timestamp("05-01")),
            ("d", 4, utc_timestamp("05-01"), "no_part_number", None),
        ],
    )


@case
def response_lookup():
    first_response = build.response("1000001", None, response_id=1)
    last_response = build.response("1000001", None, response_id=2, status=500)
    tables = {
        "products": TRACKED_PRODUCTS,
        "responses": [first_response, first_response, last_response],
    }
    return (
        tables,
        "product_id n_answers response_id status",
        [("a", 2, 2, 500), ("b", 0, None, None)],
    )


@case
def stock_status():
    tables = {
        "products": TRACKED_PRODUCTS,
        "responses": runs(
            "1000001",
            build.response_body("1"),
            build.response_body(None, buyable=True),
            None,
        ),
    }
    return (
        tables,
        "*",
        [("a", utc_timestamp("05-02"), False, 2, 1), ("b", None, None, 0, 0)],
    )


@case
def response_schema_drift():
    responses = runs(
        "1", build.response_body("1", size=1), build.response_body("1", size="1"), None
    ) + runs("2", build.response_body("1"))
    expected = [
        ("price", "array", 1, False, False),
        ("price", "array", 1, True, False),
        ("size", "number", 0.5, True, True),
        ("size", "string", 1, True, False),
    ]
    return {"responses": responses}, "member json_type share is_new is_gone", expected


@case
def promotion_spells():
    responses = runs(
        "1000001",
        *(build.response_body(offer, "8") for offer in ("6", None, "4", "8", "7")),
    )
    expected = [
        (
            "a",
            utc_timestamp("05-01"),
            utc_timestamp("05-03"),
            utc_timestamp("05-04"),
            2,
            4,
            50,
        ),
        ("a", utc_timestamp("05-05"), utc_timestamp("05-05"), None, 1, 7, 12),
    ]
    return {"products": TRACKED_PRODUCTS, "responses": responses}, "*", expected


@case
def promotion_share():
    responses = runs("1000001", build.response_body("6", "8", buyable="false")) + runs(
        "1000002", build.response_body("0.00", "8")
    )
    return (
        {"products": TRACKED_PRODUCTS, "responses": responses},
        "*",
        [(utc_timestamp("05-01"), "Soap", "own", 2, 1, 1, 0.5, 25)],
    )


@case
def was_price_audit():
    prices = [
        price("a", 4.79, "04-01"),
        price("a", 1, "03-31 23:59"),
        price("a", 1, "04-20", currency="EUR"),
    ]
    prices += [
        price("b", 4.78, "04-30"),
        price("b", 9, "05-01"),
        price("c", 4.78, "04-02"),
        price("c", 4.79, "04-03"),
    ]
    products = [product(key, url="x-1000001") for key in "abcd"]
    tables = {
        "products": products,
        "prices": prices,
        "responses": runs("1000001", build.response_body("1", "4.79")),
    }
    expected = [
        ("a", 1, "supported"),
        ("b", 1, "never_charged"),
        ("c", 2, "recently_lower"),
        ("d", 0, "no_history"),
    ]
    return tables, "product_id n_rows verdict", expected


@case
def catch_up_run():
    def build_response(part_suffix, offer, run_date, fetch_time):
        return build.response(
            f"100000{part_suffix}",
            build.response_body(offer),
            run_date,
            fetched_at=utc_timestamp(f"{run_date} {fetch_time}"),
        )

    responses = [
        build_response(1, "1.004", "05-01", "00:59"),
        build_response(1, "1", "05-01", "02:00"),
        build_response(2, "2", "05-01", "01:00"),
    ]
    responses += [
        build_response(1, "3", "05-02", "00:00"),
        build_response(1, None, "05-02", "02:00"),
    ]
    responses += [
        build_response(1, "4", "05-03", "00:00"),
        build_response(2, "1e6", "05-03", "02:00"),
    ]
    responses += [
        build_response(1, "1e6", "05-04", "00:00"),
        build_response(2, "6", "05-04", "00:00"),
        build_response(1, "5", "05-04", "02:00"),
    ]
    outcomes = [("kept", 1), ("added", 2), ("conflict", 3), ("missed", None)]
    outcomes += [("kept", 4), ("refused", None), ("added", 5), ("added", 6)]
    expected = [
        (utc_timestamp(f"05-0{n // 2 + 1}"), "ab"[n % 2], *outcome)
        for n, outcome in enumerate(outcomes)
    ]
    return (
        {"products": TRACKED_PRODUCTS, "responses": responses},
        "run_ts product_id outcome price",
        expected,
    )


@case
def run_report():
    products = [
        *TRACKED_PRODUCTS,
        product("C", product="Two\nlines"),
        product("d", url="x-1000004"),
    ]
    responses = runs("1000001", build.response_body("6", "8")) + runs(
        "1000002", build.response_body(None, "8")
    )
    expected = [
        (1, "header", None, "2025-05-01 00:00 UTC"),
        (2, "product", "C", "  ⚠ Two\nlines: no part number in URL"),
        (3, "product", "a", "  ✓ Item a: £6.00 (was £8.00, -25%) ✓"),
        (4, "product", "b", "  ⚠ Item b: no price in API response"),
        (5, "product", "d", "  ⚠ Item d: API returned no data (PN: 1000004)"),
        (6, "outcome", None, "inserted"),
        (7, "missing", None, "Missing prices for: Item b, Item d, Two\nlines"),
        (8, "total", None, "Done. 1/4 products scraped."),
    ]
    return (
        {"products": products, "responses": responses},
        "line_no section product_id line",
        expected,
    )


@case
def live_views():
    tables = {
        "products": TRACKED_PRODUCTS,
        "prices": [price("a", 1, "01-31 03:00"), price("a", 2, "03-02 03:00")],
        "responses": runs("1000001", build.response_body("3")),
        "product_edits": [build.edit("a", "deactivate", "05-01")],
    }
    expected = [
        ("aged", None, 1),
        ("collected", 3, 2),
        ("edited", None, 2),
        ("setup", 2, 1),
    ]
    return tables, "stage price n_history", expected


@case
def product_match_audit():
    name_pairs = {
        "a": ("Rose Hand Soap Gel 1L", "rose hand soap gel 1000 ml"),
        "b": ("Rose Hand Soap 1L", "Rose Hand Soap 1kg"),
        "c": ("Rose Soap", "Rose Balm"),
        "d": ("Rose Soap", "Rose"),
        "e": ("Rose Soap", "--"),
        "f": ("Rose Hand Soap 3 x 0.1g", "Rose Hand Soap 0.3g"),
    }
    products = [
        product(key, product=name, url=f"x-100000{n}")
        for n, (key, (name, _)) in enumerate(name_pairs.items())
    ]
    bodies = [build.response_body("1", name=name) for _, name in name_pairs.values()]
    responses_per_product = [
        runs(f"100000{n}", body, build.response_body("1"))
        for n, body in enumerate(bodies)
    ]
    expected = [
        ("a", 4 / 7, "match"),
        ("b", 0.6, "other_pack"),
        ("c", 1 / 3, "other_item"),
        ("d", 0.5, "match"),
    ]
    expected += [("e", None, "unchecked"), ("f", 0.5, "match")]
    return (
        {"products": products, "responses": sum(responses_per_product, [])},
        "product_id similarity verdict",
        expected,
    )


@case
def merge_duplicate_products():
    products = [
        product("a", product="Gel", active=False),
        product("b", product=" gel", url="x-1000001", brand=" ACME"),
    ]
    products += [product("c", url="y-1000001", brand=""), product("d", product="Balm")]
    products += [product("e", product="Balm", brand="Zed"), product("f")]
    prices = [
        price("a", 1, None),
        price("c", 2, "01-01"),
        price("c", 2, "01-01"),
        price("e", 4, "01-01"),
    ]
    expected = [("a", "merged", "b", False, 0, 0), ("b", "survivor", "b", True, 3, 5)]
    expected += [("c", "merged", "b", False, 0, 0)]
    expected += [
        ("d", "held", "d", True, 0, 0),
        ("e", "held", "e", True, 1, 4),
        ("f", "single", "f", True, 0, 0),
    ]
    return {"products": products, "prices": prices}, "*", expected


@case
def catalog_history():
    snapshots = [
        ("a,Zed,Gel,Soap,", "04-03"),
        ("a,Acme,Item a,Soap,", "04-01"),
        ("a,X,X,X,\na,X,X,X,", "04-02"),
    ]
    files = [
        build.catalog_file(HEADER + text, ts)
        for text, ts in [*snapshots, ("a,Acme,Gel,Soap,", "04-03")]
    ]
    expected = [
        (1, "Acme", None, utc_timestamp("04-03")),
        (2, "Zed", utc_timestamp("04-03"), utc_timestamp("04-03")),
        (3, "Acme", utc_timestamp("04-03"), None),
    ]
    return (
        {"products": [product("a")], "catalog_files": files},
        "version brand valid_from valid_to",
        expected,
    )


@case
def seed_preview():
    contents = [
        "",
        HEADER,
        f"{HEADER}a,,,,\n a,,,,",
        f"{HEADER}a,Acme,Item a,Soap,\nb,Zed,,,\nc,,,,",
    ]
    files = [build.catalog_file(text, file_id=n) for n, text in enumerate(contents)]
    expected = [
        (0, "bad_header", 0, 0, 0, 0),
        (1, "accepted", 0, 0, 0, 0),
        (2, "repeated_key", 2, 0, 0, 0),
    ]
    tables = {
        "products": [product("a", active=False), product("b")],
        "catalog_files": files,
    }
    return tables, "*", [*expected, (3, "accepted", 3, 1, 1, 1)]


@case
def catalog_set_url():
    edits = [
        build.edit("a", "set_url", "05-02", "x-1000001"),
        build.edit("a", "set_url", "05-01", "older"),
    ]
    edits += [
        build.edit("b", "set_url", "05-01", "tied"),
        build.edit("b", "set_url", "05-01", None),
    ]
    expected = [("a", "x-1000001", False), ("b", None, True)]
    return (
        {"products": TRACKED_PRODUCTS, "product_edits": edits},
        "product_id url changed",
        expected,
    )


@case
def catalog_deactivate():
    edits = [build.edit(key, "deactivate", "05-01") for key in ("a", "b ", "c")]
    edits += [build.edit("b", "Deactivate", "05-01")]
    tables = {
        "products": [*TRACKED_PRODUCTS, product("c", active=False)],
        "product_edits": edits,
    }
    expected = [("a", False, True, 1), ("b", True, False, 0), ("c", False, False, 0)]
    return tables | {"prices": [price("a", 1, None)]}, "*", expected


@case
def incoming_price_check():
    prices = [
        price("a", 9, "04-01", id=1),
        price("a", 2, "04-01", id=2),
        price("a", 0, "04-02", id=3),
    ]
    offers = [
        (2.004, "04-01"),
        (6.0, "04-03"),
        (6.01, "04-03"),
        (0.66, "04-03"),
        (2.0, "03-31"),
        (None, "04-03"),
    ]
    common_fields = {"product_id": "a", "omitted": ["retailer", "currency"]}
    pending_rows = [
        build.pending_row(
            1, row_id=n, price=amount, scraped_at=utc_timestamp(ts), **common_fields
        )
        for n, (amount, ts) in enumerate(offers)
    ]
    expected = [(0, 2, "same"), (1, 2, "changed"), (2, 2, "jump"), (3, 2, "jump")]
    expected += [(4, None, "unknown"), (5, 2, "unknown")]
    return (
        {"prices": prices, "pending_prices": pending_rows},
        "row_id stored_id verdict",
        expected,
    )


@case
def orphan_prices():
    pending_rows = [
        build.pending_row(1, row_id=n, product_id=key)
        for n, key in enumerate(["a", "a ", None, "a ", ""])
    ]
    tables = {
        "products": TRACKED_PRODUCTS,
        "pending_prices": pending_rows,
        "prices": [price("A", 1, "01-01", id=7)],
    }
    expected = [
        ("pending_prices", "", 1, 4, None),
        ("pending_prices", "a ", 2, 1, None),
    ]
    expected += [("prices", "A", 1, 7, utc_timestamp("01-01"))]
    return tables, "*", expected


@case
def assign_ids():
    pending_rows = [
        build.pending_row(batch_id, row_id=n) for n, batch_id in enumerate([2, 1, 2])
    ]
    return (
        {"pending_prices": pending_rows, "prices": [price("a", 1, None, id=40)]},
        "*",
        [(0, 2, 42), (1, 1, 41), (2, 2, 43)],
    )


@case
def price_outliers():
    prices = build_daily_prices(
        "a", [0, 0.99, 1, 4, 6, 25, 25.01]
    ) + build_daily_prices("b", [-1])
    expected = [
        (-1, None, "not_positive"),
        (0, 5, "not_positive"),
        (0.99, 5, "too_low"),
        (25.01, 5, "too_high"),
    ]
    return {"prices": prices}, "price median_price reason", expected


@case
def missing_products():
    prices = [
        price("a", 0, "04-30 23:59"),
        price("b", 1, "04-29 23:59"),
        price("b", 1, "05-01"),
        price("c", 1, None),
    ]
    expected = [
        ("b", "Item b", utc_timestamp("04-29 23:59"), 1),
        ("c", "Item c", None, None),
    ]
    return (
        {"products": [*TRACKED_PRODUCTS, product("c")], "prices": prices},
        "*",
        expected,
    )


@case
def run_coverage():
    prices = [
        price(key, 1, ts)
        for ts, keys in [("04-27", "abcd"), ("04-28", "abb"), ("04-29", "a")]
        for key in keys
    ]
    expected = [
        (0, 0, 4, "empty"),
        (1, 1, 4, "partial"),
        (3, 2, 4, "full"),
        (4, 4, 0, "full"),
    ]
    return {"prices": prices}, "n_rows n_products usual verdict", expected


@case
def price_changes():
    prices = [
        *build_daily_prices("a", [4, 4, 0, 2]),
        price("a", 3, "03-06"),
        price("a", 9, None),
    ]
    expected = [
        (utc_timestamp("03-04"), 4, 2, 0.5),
        (utc_timestamp("03-06"), 2, 3, 1.5),
    ]
    return {"prices": prices}, "previous_at old_price new_price ratio", expected


@case
def price_intervals():
    expected = [
        (
            utc_timestamp("03-03"),
            utc_timestamp("03-05"),
            utc_timestamp("03-04"),
            None,
            2,
        ),
        (utc_timestamp("03-05"), None, utc_timestamp("03-05"), True, 1),
    ]
    return (
        {"prices": build_stock_history("a", [None, None, True])},
        "valid_from valid_to last_seen_at in_stock n_rows",
        expected,
    )


@case
def daily_price_grid():
    return (
        {"prices": build_daily_prices("a", [1, 2], step=10)},
        "price age_days",
        [*((1, age) for age in range(8)), (2, 0)],
    )


@case
def weekly_price_bars():
    prices = [price("a", 9, "03-06"), price("a", 2, "03-06"), price("a", 6, "03-09")]
    return (
        {"prices": prices},
        "*",
        [("a", "Varnwick", "GBP", utc_date("03-03"), 9, 9, 2, 6, 3, 3)],
    )


@case
def prices_as_of():
    prices = [
        price("a", 1, "03-01"),
        price("a", 0, "04-30 23:59"),
        price("a", 7, "05-01"),
        price("unknown", 1, "01-01"),
    ]
    return (
        {"products": TRACKED_PRODUCTS, "prices": prices},
        "as_of price",
        [(utc_timestamp("04-01"), 1), (utc_timestamp("05-01"), 0)],
    )


@case
def rolling_price_stats():
    prices = [price("a", 1, "03-01"), price("a", 5, "03-30"), price("a", 4, "03-31")]
    expected = [(1, 1, 1, 1, False), (4, 2, 4, 4.5, True), (5, 2, 1, 3, False)]
    return {"prices": prices}, "price n_days low_price mean_price is_new_low", expected


@case
def inferred_markdowns():
    prices = build_daily_prices("a", [10, 10, 10, 9.5, 9.5, 9.5, 1, 9, 9.01])
    return (
        {"prices": prices},
        "day price regular_price depth",
        [(utc_date("03-10"), 9, 10, 0.1)],
    )


@case
def price_trends():
    prices = build_daily_prices(
        "a", [2**n for n in range(14)], "01-31", step=6
    ) + build_daily_prices("b", [1] * 14, "01-30")
    return (
        {"prices": prices},
        "product_id n_days monthly_factor trend_price",
        [("a", 14, 32, 8192)],
    )


@case
def stockout_spells():
    expected = [
        (
            utc_timestamp("03-03"),
            utc_timestamp("03-05"),
            utc_timestamp("03-06"),
            2,
            False,
        ),
        (utc_timestamp("03-07"), utc_timestamp("03-07"), None, 1, True),
    ]
    columns = "started_at last_out_at restocked_at n_rows seen_start"
    return (
        {"prices": build_stock_history("a", [False, None, False, True, False])},
        columns,
        expected,
    )


@case
def restock_survival():
    prices = build_stock_history(
        "a", [True, False, True, False, False, True]
    ) + build_stock_history("b", [False, True, False, False])
    return (
        {"prices": prices},
        "*",
        [("Varnwick", 1, 3, 1, 1, 2 / 3), ("Varnwick", 2, 1, 1, 0, 0)],
    )


@case
def weekly_availability():
    prices = [
        *build_stock_history("a", [False, False, None]),
        price("a", 1, "03-03 12:00"),
        *build_stock_history("b", [True, True]),
    ]
    return (
        {"products": TRACKED_PRODUCTS, "prices": prices},
        "*",
        [("Varnwick", "Acme", "own", utc_date("03-03"), 4, 0.75, 2, 1)],
    )


@case
def assortment_changes():
    prices = build_daily_prices(
        "a", [1, None, 1], "04-14", step=7
    ) + build_daily_prices("b", [1], "04-28")
    expected = [
        (utc_date("04-14"), 1, 1, 0, 0),
        (utc_date("04-21"), 0, 0, 0, 1),
        (utc_date("04-28"), 2, 1, 1, 0),
    ]
    return (
        {"products": TRACKED_PRODUCTS, "prices": prices},
        "week n_listed n_new n_returned n_dropped",
        expected,
    )


@case
def top_price_movers():
    keys = [f"k{n:02}" for n in range(11)]
    prices = [
        row
        for n, key in enumerate(keys, 1)
        for row in build_daily_prices(key, [0.03 * n, 0.01 * n], step=7)
    ]
    prices += build_daily_prices("a", [1, 2], step=7) + build_daily_prices(
        "b", [1, None, 9], step=7
    )
    expected = [
        *(("cut", n, key) for n, key in enumerate(keys[:10], 1)),
        ("rise", 1, "a"),
    ]
    return (
        {"products": [*TRACKED_PRODUCTS, *map(product, keys)], "prices": prices},
        "direction position product_id",
        expected,
    )


@case
def category_price_index():
    prices = build_daily_prices("a", [1, 5, 25.01], step=7) + build_daily_prices(
        "b", [5, 4, None, 8], step=7
    )
    expected = [(utc_date("03-03"), 0, 1, 100), (utc_date("03-10"), 2, 2, 200)]
    expected += [(utc_date("03-17"), 0, 1, 200), (utc_date("03-24"), 0, 1, 200)]
    return (
        {"products": TRACKED_PRODUCTS, "prices": prices},
        "week n_matched link price_index",
        expected,
    )


@case
def price_rollup():
    prices = [
        *build_daily_prices("a", [1, 1, 1.01, 0]),
        price("b", 5, "06-01"),
        price("b", 9, "01-31 03:00"),
    ]
    grand_total = (None, 4, 2, 2.0025, 1.005)
    expected = [("brand", "", 1, 1, 5, 5), ("brand", "Acme", 3, 1, 3.01 / 3, 1)]
    expected += [
        (level, *grand_total)
        for level in ("category", "category_type", "total", "type")
    ]
    tables = {"products": [product("a"), product("b", brand="")], "prices": prices}
    return tables, "level brand n_rows n_products mean_price median_price", expected


@case
def approx_price_quantiles():
    prices = [price("a", amount, "03-31 23:59") for amount in range(101)] + [
        price("a", 7, "04-01"),
        price("a", 9, None),
    ]
    expected = [
        (utc_date("03-01"), 100, 10, 50, 90, 99),
        (utc_date("04-01"), 1, 7, 7, 7, 7),
    ]
    return (
        {"products": TRACKED_PRODUCTS, "prices": prices},
        "month n_rows p10 p50 p90 p99",
        expected,
    )


@case
def frequent_price_points():
    prices = [price("a", amount, None) for amount in [5] * 197 + [0, 0, 7]]
    return {"prices": prices}, "price approx_rows n_total", [(0, 2, 200), (5, 197, 200)]


@case
def unit_prices():
    products = [product("a", product="Soap 2 x 0.5L"), product("b", product="B12g 0g")]
    tables = {
        "products": products,
        "prices": build_daily_prices("a", [9, 4]) + build_daily_prices("b", [1]),
    }
    return (
        tables,
        "*",
        [("a", 4, "GBP", 1000, "ml", 0.4), ("b", 1, "GBP", None, None, None)],
    )


@case
def category_price_rank():
    prices = (
        build_daily_prices("a", [2])
        + build_daily_prices("b", [0])
        + build_daily_prices("x", [1], in_stock=None)
        + build_daily_prices("y", [1], in_stock=False)
    )
    tables = {
        "products": [*TRACKED_PRODUCTS, *map(rival, "xyz")],
        "prices": prices + build_daily_prices("z", [2]),
    }
    expected = [
        ("a", 4, 3, 1, 1),
        ("x", 4, 1, 0.5, 0),
        ("y", 4, 1, 0.5, 0),
        ("z", 4, 3, 1, 1),
    ]
    return (
        tables,
        "product_id n_peers price_rank share_at_or_below n_cheaper_rivals",
        expected,
    )


@case
def nearest_priced_rivals():
    prices = [
        price(key, amount, "03-03")
        for key, amount in {"a": 2, "b": 1, "y": 2, "x": 2}.items()
    ]
    tables = {
        "products": [*TRACKED_PRODUCTS, *map(rival, "xyz")],
        "prices": prices + build_daily_prices("z", [3], currency="EUR"),
    }
    expected = [("a", "x", 2, None, None), ("b", None, None, "x", 2)]
    return tables, "product_id below_id below_price above_id above_price", expected


@case
def own_vs_competitor():
    prices = (
        build_daily_prices("a", [1, 3])
        + build_daily_prices("b", [1.01])
        + build_daily_prices("x", [2.01])
        + build_daily_prices("other", [9])
    )
    tables = {
        "products": [
            *TRACKED_PRODUCTS,
            rival("x", active=False),
            product("other", type="Own"),
        ],
        "prices": prices,
    }
    columns = "n_own n_competitor own_median competitor_median price_index"
    return tables, columns, [(1, 0, 3, None, None), (2, 1, 1.005, 2.01, 50)]


@case
def brand_price_correlation():
    prices_by_brand = {
        "with": [3, 4] * 16,
        "against": [4, 3] * 15,
        "apart": [3, 3, 4, 4] * 8,
    }
    prices_by_brand |= {"brief": [3, 4] * 14 + [3], "still": [3] * 32 + [4]}
    prices = build_daily_prices("a", [1, 2] * 16) + [
        row
        for key, amounts in prices_by_brand.items()
        for row in build_daily_prices(key, amounts)
    ]
    tables = {
        "products": [
            *TRACKED_PRODUCTS,
            *(rival(key, brand=key) for key in prices_by_brand),
        ],
        "prices": prices,
    }
    return (
        tables,
        "rival_brand n_days correlation",
        [("against", 30, -1), ("apart", 32, 0), ("with", 32, 1)],
    )


@case
def retailer_price_spread():
    prices = build_daily_prices("a", [2, 2], retailer="a") + build_daily_prices(
        "a", [2], retailer="B", in_stock=None
    )
    prices += build_daily_prices("a", [5], retailer="C")
    prices += build_daily_prices(
        "a", [1, 1], retailer="D", in_stock=False
    ) + build_daily_prices("a", [1], retailer="E", currency="EUR")
    return {"prices": prices}, "*", [("a", "GBP", utc_date("03-03"), 3, 2, 5, 3, "B")]


@case
def retailer_basket_index():
    prices = build_daily_prices("a", [16, 1, 3, 7], retailer="B") + build_daily_prices(
        "a", [1, 2, 3], retailer="a"
    )
    return (
        {"prices": prices},
        "*",
        [("B", "a", "GBP", utc_date("03-01"), 3, 1, 1, 1, 2)],
    )


@case
def price_follow_lags():
    prices = build_daily_prices("a", [9, 8, 7], retailer="L") + build_daily_prices(
        "a", [9, 8, *[None] * 7, 6], retailer="F"
    )
    return (
        {"prices": prices},
        "*",
        [("F", "L", "cut", 2, 1, 1), ("L", "F", "cut", 2, 1, 7)],
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because small queries mostly wait."""
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        tables, columns, _ = CASES[name]()
        data_dir = write_tables(cases_dir / name, **tables)
        return values(
            get_named_queries()[name](spark.newSession(), data_dir), *columns.split()
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_case, name)
            for name in CASES
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_named_query_returns_expected_rows(results, name):
    def to_comparable(value):
        return (
            pytest.approx(float(value)) if isinstance(value, Decimal | float) else value
        )

    assert [tuple(map(to_comparable, row)) for row in results[name].result()] == CASES[
        name
    ]()[2]
