"""Small synthetic input tables with frequent ties, nulls, duplicates and boundary values.

Some text is deliberately malformed. The price log is skewed: one product has over a third of its rows.
"""

import csv
import io
import json
import random
from datetime import timedelta

from tests import builders as build
from tests.builders import utc_timestamp

KEYS = [
    "hot",
    "007",
    "7",
    "a",
    "A",
    "a ",
    "é",
    "",
    *(f"p{number}" for number in range(32)),
]
PARTS = ["1000001", "10000002", "01000003", "1000004", "1000005", "1000006", "1000007"]
URLS = [
    None,
    "",
    "https://shop.example/123456",
    *(f"https://shop.example/x-{part}" for part in PARTS),
]
RETAILERS = ["Varnwick", "Varnwick", "varnwick", "Élan", "Zed"]
CATEGORIES = ["Soap", "Soap", "Wipes/Pads", "", "Skincare"]
WORDS = [
    "Hand",
    "hand",
    "Cream",
    "Crème",
    "Soap",
    "2 x 0.5L",
    "75ML",
    "0g",
    "1.1 kg",
    "保湿",
    'say "hi"',
    "a,b",
    "x\ny",
]
LONG_NAME = [f"w{number}" for number in range(18)]
BOUNDARY_TIMESTAMPS = [
    "01-31 03:00",
    "01-31 03:00:00.000001",
    "02-01",
    "03-09 05:30",
    "03-30 23:59:59.999999",
    "03-31",
    "06-01",
]
RUN_TIMESTAMPS = [
    "05-01 03:00",
    "05-02 03:00:00.5",
    "05-02 23:59",
    "05-04",
    "05-05 06:00",
    "05-06 12:00",
]


def generate_edge_case_tables(seed):
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    generators = {
        "products": _generate_products,
        "prices": _generate_prices,
        "responses": _generate_responses,
        "product_pages": _generate_pages,
        "catalog_files": _generate_catalog_files,
        "pending_products": _generate_pending_products,
        "pending_prices": _generate_pending_prices,
        "product_edits": _generate_edits,
        "redirects": _generate_redirects,
    }
    return {name: generate(rng) for name, generate in generators.items()}


def _shuffle_with_duplicates(rng, rows):
    return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 8)


def _generate_attributes(rng):
    is_long = rng.random() < 0.3
    name_words = (
        rng.sample(LONG_NAME, rng.randint(9, 17))
        if is_long
        else rng.sample(WORDS, rng.randint(0, 4))
    )
    return {
        "brand": rng.choice(["Acme", "Hand", ""]),
        "product": " ".join(name_words),
        "category": rng.choice(CATEGORIES),
        "type": rng.choice(
            ["own", "own", "competitor", "competitor", "competitor", "Own", ""]
        ),
        "url": rng.choice(URLS),
    }


def _generate_products(rng):
    created_timestamps = [None, utc_timestamp("01-01")]
    return [
        build.product(
            key,
            **_generate_attributes(rng),
            active=rng.random() < 0.85,
            created_at=rng.choice(created_timestamps),
        )
        for key in KEYS
    ]


def _generate_timestamp(rng):
    if rng.random() < 0.08:
        return utc_timestamp(rng.choice(BOUNDARY_TIMESTAMPS))
    return utc_timestamp("01-20") + timedelta(
        days=rng.choice([*range(25), *range(75, 101)]), hours=rng.choice([0, 3, 3, 23])
    )


def _generate_prices(rng):
    amounts = [10, 10, 10, 10, 9, 9.01, 12, 2, 50, 50.01, 1.99, 0, -1, 999999.99]
    rows = [
        build.price(
            rng.choice(["hot"] * 20 + KEYS[:6] * 3 + KEYS[:-4] + ["unknown"]),
            rng.choice(amounts),
            _generate_timestamp(rng) if rng.random() < 0.99 else None,
            retailer=rng.choice(RETAILERS),
            currency=rng.choice(["GBP"] * 9 + ["EUR"]),
            in_stock=rng.choice([True, True, False, False, None]),
        )
        for _ in range(3000)
    ]
    duplicates = [
        build.price("hot", 10, "04-10 03:00", in_stock=False) for _ in range(600)
    ]
    days = [utc_timestamp("01-20") + timedelta(days=day) for day in range(24)]
    step_increase_rows = [
        build.price("a", 20 + index // 12, day, retailer="Steady")
        for index, day in enumerate(days)
    ]
    return rows + duplicates + step_increase_rows


def _generate_responses(rng):
    amounts = [
        "8.00",
        "7",
        "6.005",
        " 9.75\t",
        "10",
        10,
        0,
        "0.00",
        "-1",
        "",
        "£5",
        None,
        "1e1",
        True,
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"catalogEntryView":[{}]}',
        '{"catalogEntryView":[{"price":',
    ]

    def generate_body():
        members = rng.choice(
            [
                {},
                {"buyable": "true"},
                {"buyable": True},
                {"buyable": None},
                {"name": 'A "b"'},
            ]
        )
        return (
            rng.choice(invalid_bodies)
            if rng.random() < 0.1
            else build.response_body(*rng.choices(amounts, k=2), **members)
        )

    rows = [
        build.response(
            rng.choice([*PARTS, PARTS[0], "9999999", None]),
            generate_body(),
            run_ts,
            status=(
                403
                if run_ts == RUN_TIMESTAMPS[3]
                else rng.choice([200] * 9 + [404, 429, None])
            ),
            fetched_at=utc_timestamp(run_ts)
            + timedelta(minutes=rng.choice([0, 5, 14, 15])),
        )
        for run_ts in RUN_TIMESTAMPS
        for _ in range(18)
    ]
    overflow_rows = [
        build.response(
            part, build.response_body("999999.995", extra=1), RUN_TIMESTAMPS[1]
        )
        for part in PARTS[:2]
    ]
    return _shuffle_with_duplicates(rng, rows + overflow_rows)


def _generate_pages(rng):
    def generate_html():
        amount = rng.choice(
            ["4.5", "4.50", "0", "999999.99", "1000000", "4.505", "", "£4"]
        )
        offer = {
            "price": rng.choice([amount, 3.25]),
            "availability": rng.choice(["x/InStock", "x/OutOfStock"]),
        }
        json_ld = json.dumps(
            {
                "@type": rng.choice(["Product", "Thing"]),
                "offers": rng.choice([offer, [offer], []]),
            }
        )
        fragments = [
            f'<meta property="product:price:amount" content="{amount}">',
            "<META content='out of stock' PROPERTY='product:availability' />",
            '<!-- <meta property="product:price:amount" content="1.00"> -->',
            f'<script type="application/ld+json">{json_ld}</script>',
            f'<script type="application/ld+json">{json_ld[:-2]}</script>',
        ]
        return "".join(rng.sample(fragments, rng.randint(0, 5))) or None

    rows = [
        build.page(
            rng.choice([*KEYS[:10], "unknown"]),
            generate_html(),
            run_ts=utc_timestamp(rng.choice(RUN_TIMESTAMPS[:2])),
            retailer=rng.choice(["Varnwick", "Zed"]),
            rendered=rng.random() < 0.5,
            status=rng.choice([200] * 6 + [404, None]),
        )
        for _ in range(120)
    ]
    return _shuffle_with_duplicates(
        rng, [*rows, build.page("unknown", generate_html(), retailer="Idle")]
    )


def _generate_catalog_files(rng):
    def generate_csv():
        header = ["product_id", "brand", "product", "category", "type", "url", "notes"]
        header = [
            name
            for name in rng.sample(header, 7)
            if name != rng.choice(["type", "type", "notes", "url", ""])
        ]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(rng.randint(0, 4)):
            row = {
                "product_id": rng.choice([*KEYS[:12], "hot", "hot", "new1", "new2"]),
                **_generate_attributes(rng),
            }
            cells = [
                rng.choice(["", "", "\t", "\u3000"]) + (row.get(name) or "")
                for name in header
            ]
            writer.writerow([*cells, "surplus"][: rng.choice([0, 4, 7, 7, 8])])
        return rng.choice(["", "\ufeff"]) + buffer.getvalue()

    timestamps = ["04-30 20:00", "04-30 21:00", "04-29"]
    return [
        build.catalog_file(content, rng.choice(timestamps))
        for content in ["", "\ufeff", *(generate_csv() for _ in range(40))]
    ]


def _generate_pending_row(rng, batch_id, columns):
    payload = {
        name: None if rng.random() < 0.02 else value for name, value in columns.items()
    }
    omitted = rng.choice(
        [None, [], [None, "Brand"], [name for name in columns if rng.random() < 0.2]]
    )
    return build.pending_row(
        batch_id,
        **payload,
        omitted=omitted,
        sent_at=utc_timestamp(rng.choice(RUN_TIMESTAMPS)),
    )


def _generate_pending_products(rng):
    keys = [*KEYS[:8], "new1", "new2", " new2"]
    return [
        _generate_pending_row(
            rng,
            rng.randint(1, 40),
            {"product_id": rng.choice(keys), **_generate_attributes(rng)},
        )
        for _ in range(80)
    ]


def _generate_pending_prices(rng):
    amounts = [10.0, 30.0, 30.01, 1.005, -1.005, 0.0, 999999.994] * 8 + [
        999999.995,
        float("nan"),
        float("-inf"),
    ]

    def generate_columns():
        return {
            "product_id": rng.choice(["hot"] * 20 + KEYS + ["unknown"]),
            "retailer": rng.choice(RETAILERS),
            "price": rng.choice(amounts),
            "currency": "GBP",
            "in_stock": rng.choice([True, False, None]),
            "scraped_at": _generate_timestamp(rng),
        }

    return [
        _generate_pending_row(rng, rng.randint(1, 100), generate_columns())
        for _ in range(200)
    ]


def _generate_edits(rng):
    kinds = ["set_url"] * 8 + ["deactivate", "SET_URL", None]
    timestamps = [*RUN_TIMESTAMPS, "04-29 03:00", "04-29 02:59:59", "05-02"]
    keys = [*KEYS[:12], "hot", "hot", "unknown", None]
    rows = [
        build.edit(
            rng.choice(keys),
            rng.choice(kinds),
            rng.choice(timestamps),
            rng.choice(URLS),
        )
        for _ in range(80)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_redirects(rng):
    def build_chain(start_url, hops):
        urls = [start_url, *(f"{start_url}/{hop}" for hop in range(hops))]
        return [
            build.redirect(from_url, to_url) for from_url, to_url in zip(urls, urls[1:])
        ]

    timestamps = ["03-01", "03-02"]
    random_redirects = [
        build.redirect(
            rng.choice(["", *URLS[5:]]), rng.choice(URLS), rng.choice(timestamps)
        )
        for _ in range(10)
    ]
    return _shuffle_with_duplicates(
        rng, build_chain(URLS[3], 20) + build_chain(URLS[4], 21) + random_redirects
    )
