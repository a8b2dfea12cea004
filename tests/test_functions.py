"""Test column expressions against hand-computed values and equivalent Python calculations."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql.functions import col

from shelfledger.functions import dates, money, text
from tests.builders import utc_timestamp


def evaluate(spark, column_func, inputs):
    """Apply a column function and return a dict mapping each input to its result."""
    inputs = list(inputs)
    df = spark.createDataFrame(pa.table({"place": range(len(inputs)), "value": inputs}))
    results = (
        df.select("place", column_func(col("value")).alias("result"))
        .toArrow()
        .sort_by("place")
    )
    return dict(zip(inputs, results["result"].to_pylist()))


def assert_cases(spark, column_func, cases):
    assert evaluate(spark, column_func, cases) == cases


def test_days_and_weeks_are_utc(spark):
    before_epoch = utc_timestamp("01-01").replace(year=1970) - timedelta(microseconds=1)
    assert_cases(
        spark,
        dates.utc_day,
        {
            utc_timestamp("03-31"): date(2025, 3, 31),
            before_epoch: date(1969, 12, 31),
            None: None,
        },
    )
    assert_cases(
        spark,
        dates.utc_week,
        {
            utc_timestamp("03-30 23:59:59.999999"): date(2025, 3, 24),
            utc_timestamp("03-31"): date(2025, 3, 31),
        },
    )
    assert_cases(spark, dates.utc_midnight, {date(2025, 3, 9): utc_timestamp("03-09")})
    assert_cases(
        spark,
        dates.minute_label,
        {utc_timestamp("05-01 03:07:59.9"): "2025-05-01 03:07 UTC"},
    )


def test_shift_timestamp_ignores_dst_transitions(spark):
    assert_cases(
        spark,
        lambda timestamp: dates.shift_timestamp(timestamp, timedelta(hours=48)),
        {utc_timestamp("03-08 12:00"): utc_timestamp("03-10 12:00")},
    )


def test_stored_price_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [1.005, -1.005, 2.675, 999999.994]
    amounts += [float(f"{rng.randrange(10**8 - 1) / 100:.2f}5") for _ in range(2000)]
    expected = {
        amount: Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    invalid_cases = dict.fromkeys(
        [999999.995, -999999.995, float("inf"), float("nan"), None]
    )
    assert_cases(spark, money.stored_price, expected | invalid_cases)


def test_pence_conversion_round_trip(spark):
    prices = [
        Decimal(amount) for amount in ("0.00", "0.29", "1.15", "-4.35", "999999.99")
    ]
    assert_cases(spark, money.pence, {price: int(price * 100) for price in prices})
    assert_cases(
        spark,
        lambda price: money.from_pence(money.pence(price)),
        {price: price for price in prices},
    )


def test_discount_matches_python_for_all_small_prices(spark):
    price_pairs = [
        (offer_pence / 100, original_pence / 100)
        for original_pence in range(2, 1001, 19)
        for offer_pence in range(-3, original_pence)
    ]
    cases = {
        (offer_price, original_price): round((1 - offer_price / original_price) * 100)
        for offer_price, original_price in price_pairs
    }
    cases |= {(7.0, 8.0): 12, (9.75, 10.0): 3, (-1.0, 4.0): 125, (-1e300, 1.0): None}
    assert_cases(spark, lambda pair: money.discount_pct(pair[0], pair[1]), cases)


def test_formats_amounts_to_two_decimal_places(spark):
    assert_cases(
        spark,
        money.two_places,
        {
            6.0: "6.00",
            2.675: "2.68",
            -1.0: "-1.00",
            1e40: f"1{'0' * 40}.00",
            None: None,
        },
    )
    assert_cases(
        spark, money.two_places, {1e23: f"1{'0' * 23}.00", -2e23: f"-2{'0' * 23}.00"}
    )
    assert_cases(spark, money.two_places, {2.0**60: "1152921504606847000.00"})


def test_strip_matches_python_strip(spark):
    padded_values = [
        f"{chr(code_point)}a b{chr(code_point)}"
        for code_point in [*range(1, 0x3001), 0xFEFF]
    ]
    assert_cases(spark, text.strip, {value: value.strip() for value in padded_values})


def test_part_number(spark):
    cases = {
        "https://shop.example/cream-350g-10000001": "10000001",
        "a-0123456": "0123456",
        "a-123456": None,
        "a-123456789": "12345678",
        "1234567/a-87654321": "1234567",
        "a-١٢٣٤٥٦٧": None,
        "": None,
        None: None,
    }
    assert_cases(spark, text.part_number, cases)


def test_pack_sizes(spark):
    cases = {
        "Soap 2 x 0.5L": (1000, "ml"),
        "Gel 3×25 ML, 1kg": (75, "ml"),
        "Salts 1.1kg": (1100, "g"),
        "SPF 50 100ml": (100, "ml"),
        "B2 x 50g": (50, "g"),
        "é5g": (5, "g"),
    }
    cases |= dict.fromkeys(
        ["No5ml", "5 large", "Oil x120", ".5l", "0ml 5ml", ""], (None, None)
    )
    assert_cases(
        spark,
        text.pack_quantity,
        {name: quantity for name, (quantity, _) in cases.items()},
    )
    assert_cases(
        spark, text.pack_unit, {name: unit for name, (_, unit) in cases.items()}
    )


def test_words_and_name_keys(spark):
    assert_cases(
        spark,
        text.words,
        {"Hand-CRÈME, hand 75ml 保湿": ["75ml", "crème", "hand", "保湿"], "--": []},
    )
    assert_cases(
        spark,
        text.name_key,
        {" Hand\t\nCRÈME ": "hand crème", "a\u00a0b": "a\u00a0b", " \t": None},
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = evaluate(
        spark, text.folder_name, ["", "a/b", "a b", "..", "保湿", "x" * 5000]
    ).values()
    assert len(set(names)) == 6
    assert all(
        name.replace("-", "").isalnum() and name.isascii() and len(name) < 100
        for name in names
    )
