"""Column expressions for extracting prices from the meta tags and JSON-LD of product pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
)

_TAG_SUFFIX_PATTERN = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[^\s/>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"

# Match in a single left-to-right pass, so markup inside a comment or script is never mistaken for a tag.
_ELEMENT_PATTERN = rf"(?is)<(?:!--.*?(?:-->|\z)|meta{_TAG_SUFFIX_PATTERN}|script{_TAG_SUFFIX_PATTERN}.*?(?:</script\s*>|\z))"
_SCRIPT_TEXT_PATTERN = rf"(?is)\A<script{_TAG_SUFFIX_PATTERN}(.*)</script\s*>\z"

_VALID_AMOUNT_PATTERN = r"\A[0-9]{1,6}(?:\.[0-9]{1,2})?\z"
# Numeric JSON prices are quoted before parsing, which would otherwise normalize 4.500 and 1e2 into valid amounts.
_NUMERIC_PRICE_PATTERN = (
    r'("price"\s*+:\s*+)(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)'
)


def extract_page_elements(html: Column) -> Column:
    """Extract all meta tags, scripts and comments as an array of raw HTML strings, in document order."""
    return regexp_extract_all(html, lit(_ELEMENT_PATTERN), 0)


def extract_meta_content(elements: Column, property_name: str) -> Column:
    """Return the content of the first meta tag with the given property, or null if there is none."""
    tags = F.filter(
        elements,
        lambda element: _extract_attribute(element, "meta", "property")
        == property_name,
    )
    return _extract_attribute(get(tags, 0), "meta", "content")


def extract_structured_offer(elements: Column) -> Column:
    """Return the first or only offer in the first JSON-LD script that describes a product."""
    scripts = F.filter(
        elements,
        lambda element: _extract_attribute(element, "script", "type")
        == "application/ld+json",
    )
    documents = transform(scripts, _parse_script)
    products = F.filter(
        documents, lambda doc: try_variant_get(doc, "$['@type']", "string") == "Product"
    )
    return get(transform(products, _first_offer), 0)


def parse_price(text: Column) -> Column:
    """Parse plain digits with at most two decimal places as a price. Return null for any other text."""
    return regexp_extract(text, _VALID_AMOUNT_PATTERN, 0).try_cast("decimal(8,2)")


def _parse_script(script: Column) -> Column:
    return try_parse_json(
        regexp_replace(
            regexp_extract(script, _SCRIPT_TEXT_PATTERN, 1),
            _NUMERIC_PRICE_PATTERN,
            '$1"$2"',
        )
    )


def _first_offer(product: Column) -> Column:
    offer_schema = "struct<price:string,availability:string>"
    return coalesce(
        try_variant_get(product, "$.offers[0]", offer_schema),
        try_variant_get(product, "$.offers", offer_schema),
    )


def _extract_attribute(element: Column, tag: str, name: str) -> Column:
    """Return an attribute's value, or an empty string if the tag does not match or the attribute is missing."""
    other_attrs_pattern = rf"(?:[\s/]*+(?!{name}[\s=/>]){_ATTRIBUTE_PATTERN})*+"
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return regexp_extract(
        element,
        rf"(?i)\A<{tag}{other_attrs_pattern}[\s/]*+{name}\s*+=\s*+{value_pattern}",
        1,
    )
