"""Tests for price extraction from responses and pages. Inputs are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal

from shelfledger.operators import pages, responses, runs
from tests import builders as build
from tests.builders import create_df, values


def build_body_with_prices(*pairs):
    return json.dumps(
        {
            "catalogEntryView": [
                {"price": [{"usage": usage, "value": value} for usage, value in pairs]}
            ]
        }
    )


def assert_body_cases(spark, operator, columns, cases):
    rows = [build.response("1000001", body) for body in cases]
    actual = values(
        operator(create_df(spark, "responses", rows + rows)), "response_id", *columns
    )
    assert dict(zip(cases, [row[1:] for row in actual], strict=True)) == cases


def test_extracts_offer_and_display_prices(spark):
    invalid_prices = ["5d", "0x1p3", "4,99", "nan", "1e999", "٥", ["5"], {"a": 5}]
    mixed_prices_json = (
        '[null,3,{"usage":"Offer","value":1e2},{"usage":"Offer","value":1e999}]'
    )
    cases = {
        build_body_with_prices(("Display", "8.00"), ("Offer", "6.00")): (6, 8),
        build_body_with_prices(("Offer", "4"), ("Offer", "5")): (5, None),
        build_body_with_prices(
            ("Offer", "4"), ("Offer", "£5"), ("Offer", ""), ("Offer", None)
        ): (4, None),
        build_body_with_prices(
            ("Display", "9"), ("Display", "0"), ("Display", -2), ("Offer", "-1")
        ): (-1, 9),
        build_body_with_prices(("Offer", "0.00")): (0, None),
        build_body_with_prices(
            ("Offer", 0), ("Offer", 0.0), ("Offer", False), ("Offer", True)
        ): (None, None),
        build_body_with_prices(("Display", "8"), ("offer", "6"), (["Offer"], "6")): (
            None,
            8,
        ),
        build_body_with_prices(("Display", 1e22), ("Offer", " +.25e1\n")): (2.5, 1e22),
        build_body_with_prices(*[("Offer", price) for price in invalid_prices]): (
            None,
            None,
        ),
        '{"catalogEntryView":[{"price":' + mixed_prices_json + "}]}": (100, None),
        '{"catalogEntryView":[{"price":[{"Usage":"Offer","Value":"1"}]}]}': (
            None,
            None,
        ),
        '{"catalogEntryView":[{"price":{"usage":"Offer","value":"1"}}]}': (None, None),
        '{"catalogEntryView":[{"price":null},{"price":[{"usage":"Offer","value":"1"}]}]}': (
            None,
            None,
        ),
    }
    assert_body_cases(spark, responses.offer_prices, ["offer", "display"], cases)


def test_in_stock_only_when_buyable_is_string_true_or_missing(spark):
    cases = {
        build.response_body("1", buyable=flag): (flag == "true",)
        for flag in ("true", "false", "True", True, None, 1)
    }
    assert_body_cases(
        spark,
        responses.offer_prices,
        ["in_stock"],
        cases | {build.response_body("1"): (True,)},
    )


def test_response_states(spark):
    invalid_json_bodies = [
        None,
        "",
        " ",
        "<html>",
        '{"catalogEntryView":[{"a"',
        "{'catalogEntryView':[{'a':1}]}",
    ]
    no_entry_bodies = ["null", "[]", "7", '"x"', '{"CatalogEntryView":[{"a":1}]}']
    no_entry_bodies += [
        f'{{"catalogEntryView":{view}}}'
        for view in ("[]", "[{}]", '[null,{"a":1}]', '{"a":1}', "[[1]]")
    ]
    cases = dict.fromkeys(invalid_json_bodies, ("bad_json", None, None, None))
    cases |= dict.fromkeys(no_entry_bodies, ("no_entry", None, None, None))
    cases |= {
        ' {"catalogEntryView": [{"name": "Cr\\u00e8me \\"x\\"", "price": [1, null]}, 2]}\n': (
            "ok",
            2,
            'Crème "x"',
            2,
        ),
        '{"catalogEntryView":[{"name":5,"price":"[1]"}]}': ("ok", 1, None, 0),
    }
    assert_body_cases(
        spark,
        responses.response_entries,
        ["state", "n_entries", "entry_name", "n_prices"],
        cases,
    )


def test_missing_names_lists_all_names_in_code_point_order(spark):
    names = ["b", "B", "a", "a", "", "😀", "Ｚ"]
    products_df = create_df(
        spark,
        "products",
        [build.product(str(index), product=name) for index, name in enumerate(names)],
    )
    responses_df = create_df(spark, "responses", [build.response(None, None)])
    rejects_df = runs.collection_rejects(
        products_df, responses_df, responses.decode(responses_df)
    )
    lines_df = runs.missing_names(rejects_df, names_per_line=3)
    assert values(lines_df, "line_no", "n_names", "names") == [
        (1, 3, ", B, a"),
        (2, 3, "a, b, Ｚ"),
        (3, 1, "😀"),
    ]


def build_meta_tag(content, property_name="product:price:amount"):
    return f'<meta property="{property_name}" content="{content}">'


def build_json_ld_script(offers, schema_type="Product"):
    return f'<script type="application/ld+json">{json.dumps({"@type": schema_type, "offers": offers})}</script>'


def test_page_prices(spark):
    no_price = ("none", None, None)
    out_of_stock_tag = build_meta_tag("out of stock", "product:availability")
    cases = {
        build_meta_tag("4.5"): ("meta", "4.5", True),
        build_meta_tag("4")
        + out_of_stock_tag
        + build_meta_tag("in stock", "product:availability"): ("meta", "4", False),
        build_meta_tag("4")
        + build_meta_tag("Out Of Stock", "product:availability"): ("meta", "4", True),
        "<META Content = '7.25'\n PROPERTY='product:price:amount'/>": (
            "meta",
            "7.25",
            True,
        ),
        "<meta async property=product:price:amount content=8>": ("meta", "8", True),
        build_meta_tag("3").replace(
            "meta", """meta title="a > b content='1'" data-content=2"""
        ): ("meta", "3", True),
        f"<!-- {build_meta_tag('1')} -->{build_meta_tag('2')}<!-- {out_of_stock_tag}": (
            "meta",
            "2",
            True,
        ),
        f"<script>let tag = '{build_meta_tag('1')}'</script>{build_meta_tag('2')}": (
            "meta",
            "2",
            True,
        ),
        "<p>filler</p>" * 100_000 + build_meta_tag("9"): ("meta", "9", True),
        build_meta_tag("£5") + build_meta_tag("5"): no_price,
        build_meta_tag("5", "Product:Price:Amount")
        + build_meta_tag("5").replace("meta", "metadata"): no_price,
        build_meta_tag("")
        + out_of_stock_tag
        + build_json_ld_script({"price": "3.10"}): ("json_ld", "3.1", True),
        build_json_ld_script({"price": 1}, "Thing")
        + build_json_ld_script({"price": 2}): ("json_ld", "2", True),
        build_json_ld_script(
            [{"price": 2.5, "availability": "x/OutOfStock"}, {"price": 3}]
        ): ("json_ld", "2.5", False),
        build_json_ld_script({"price": 1}).replace("}}", "")
        + build_json_ld_script({"price": 6}): ("json_ld", "6", True),
        build_json_ld_script([]) + build_json_ld_script({"price": 6}): no_price,
        build_json_ld_script({"price": 6}).replace(
            "application/ld+json", "text/plain"
        ): no_price,
        None: no_price,
    }
    cases |= {
        build_meta_tag(amount): no_price
        for amount in ("1234567", "1.234", "1.", ".5", "-1", " 1", "1\n")
    }
    cases |= {
        build_json_ld_script({"price": 7}).replace("7", number): no_price
        for number in ("4.500", "1e2", "-0.0", "07")
    }
    cases[build_json_ld_script({"price": 7}).replace("7", "4.50")] = (
        "json_ld",
        "4.5",
        True,
    )
    rows = [build.page("a", html) for html in cases]
    error_page = build.page("a", build_meta_tag("1"), status=404)

    actual = values(
        pages.page_prices(create_df(spark, "product_pages", [*rows, *rows, error_page]))
    )
    expected = [
        (source, price and Decimal(price), in_stock)
        for source, price, in_stock in [*cases.values(), no_price]
    ]
    assert [row[1:] for row in actual] == expected
