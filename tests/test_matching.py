"""Tests for similarity joins, connected components and redirects against brute-force results."""

import random
from fractions import Fraction

import pytest
from shelfledger.operators.redirects import resolve_urls
from tests import builders as build
from tests.builders import create_df, values


@pytest.fixture(scope="module")
def crowded_catalog():
    """Build products with names of 0 to 40 words. A small vocabulary yields near and exact duplicates at all lengths."""
    rng = random.Random(4)

    def generate_name():
        vocabulary = [f"w{i}" for i in range(rng.choice([2, 6, 9, 14, 16, 40]))]
        return " ".join(
            rng.sample(
                vocabulary, rng.randint(len(vocabulary) // 2 - 1, len(vocabulary))
            )
        )

    product_types = ["own", "competitor", "competitor"]
    return [
        build.product(
            f"{key:03}", product=generate_name(), type=rng.choice(product_types)
        )
        for key in range(240)
    ]


def jaccard_similarity(left, right):
    left = set(left["product"].split())
    right = set(right["product"].split())
    return Fraction(len(left & right), len(left | right) or 1)


def test_redirects_resolve_up_to_twenty_hops(spark):
    redirects = [build.redirect(f"u{hops}", f"u{hops - 1}") for hops in range(1, 41)]
    redirects += [
        build.redirect(*hop)
        for hop in [("self", "self"), ("ping", "pong"), ("pong", "ping"), ("", "u0")]
    ]
    redirects += [
        build.redirect("undone", None, "03-02"),
        build.redirect("undone", "u0", "03-01"),
    ]
    unresolved = ("unresolved", None, None)
    expected = {
        f"u{hops}": ("moved", "u0", hops) if hops <= 20 else unresolved
        for hops in range(1, 41)
    }
    expected |= {
        "u0": ("direct", "u0", 0),
        "undone": ("direct", "undone", 0),
        "self": unresolved,
        "ping": unresolved,
    }
    expected |= {"": ("no_url", None, None)}

    products = create_df(
        spark, "products", [build.product(url, url=url) for url in expected]
    )
    actual = values(
        resolve_urls(products, create_df(spark, "redirects", redirects * 2))
    )
    assert {row[0]: row[1:] for row in actual} == expected
