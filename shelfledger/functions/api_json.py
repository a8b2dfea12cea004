"""Column expressions for parsing responses from the retailer's product API.

Bodies are parsed as VARIANT because the rules depend on JSON types, which ``from_json`` would coerce:
``"0"`` is a price and ``0`` is not, ``"true"`` is in stock and ``true`` is not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    schema_of_variant,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# API field names and the values of a price's usage field.
ENTRIES_FIELD = "catalogEntryView"
PRICE_LIST_FIELD = "price"
BUYABLE_FIELD = "buyable"
OFFER_USAGE = "Offer"
DISPLAY_USAGE = "Display"

# Spark's cast alone would also accept 5d, 0x1p3 and NaN.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def first_entry(document: Column) -> Column:
    """Return a response's first entry as a map of variants, or null if it is not a JSON object."""
    return try_variant_get(document, f"$.{ENTRIES_FIELD}[0]", "map<string,variant>")


def all_entries(document: Column) -> Column:
    """Return a response's entries as an array of variants."""
    return try_variant_get(document, f"$.{ENTRIES_FIELD}", "array<variant>")


def price_list(entry: Column) -> Column:
    """Return an entry's prices as (usage, value) structs. Elements that are not JSON objects become null."""
    return try_variant_get(
        entry[PRICE_LIST_FIELD], "$", "array<struct<usage:string,value:variant>>"
    )


def offer_amount(prices: Column) -> Column:
    """Return the selling price: the last valid Offer amount in a price list, regardless of sign."""
    return try_element_at(_valid_amounts(prices, OFFER_USAGE), lit(-1))


def display_amount(prices: Column) -> Column:
    """Return the list price: the last valid, positive Display amount in a price list."""
    return try_element_at(
        F.filter(_valid_amounts(prices, DISPLAY_USAGE), lambda amount: amount > 0),
        lit(-1),
    )


def is_buyable(entry: Column) -> Column:
    """Return whether an entry is in stock: its stock flag is missing or is exactly the string "true"."""
    flag = entry[BUYABLE_FIELD]
    return flag.isNull() | json_string(flag).eqNullSafe("true")


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _valid_amounts(prices: Column, usage: str) -> Column:
    values = F.filter(prices, lambda price: price["usage"] == usage)["value"]
    return F.filter(
        transform(values, _parse_amount), lambda amount: F.abs(amount) < float("inf")
    )


def _parse_amount(value: Column) -> Column:
    amount = regexp_extract(value.try_cast("string"), _DECIMAL_PATTERN, 0).try_cast(
        "double"
    )
    return when(schema_of_variant(value) == "STRING", amount).when(amount != 0, amount)
