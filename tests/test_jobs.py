"""Tests for batch jobs: writes, constraint validation, crash recovery and idempotency."""

import json
from dataclasses import dataclass
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from shelfledger.jobs import derived_tables, export, maintenance, merging
from shelfledger.jobs.collection import RUNS, append_batches, collect_prices
from shelfledger.jobs.collectors import ApiCollector, Collector, PageCollector
from shelfledger.jobs.nightly import run_nightly
from shelfledger.jobs.setup import ORPHAN_PRICES, ConstraintError, set_up_store
from shelfledger.operators import validation, views
from shelfledger.sources.store import Store
from shelfledger.sources.tables import PRICES, PRODUCTS
from tests import builders as build
from tests.builders import (
    utc_timestamp,
    get_file_mtimes,
    create_df,
    create_store,
    reopen_store,
    values,
)
from tests.compare import assert_same_rows

HEADER = "product_id,brand,product,category,url\n"
AS_OF = utc_timestamp("05-01 03:00")


@pytest.fixture
def store(spark, tmp_path):
    products = [
        build.product("a", id=1, url="x-1000001", created_at=utc_timestamp("01-01")),
        build.product("b", id=2, url="x-1000002"),
        build.product("off", id=9, url="x-1000001", active=False),
    ]
    return create_store(
        spark, tmp_path, products, [build.price("a", 5, "04-30", id=100)]
    )


@pytest.fixture
def api(spark):
    responses = [
        build.response("1000001", build.response_body("1.005"), "05-01"),
        build.response("1000001", build.response_body("2"), "05-02"),
        build.response("1000002", build.response_body("999999.995"), "05-02"),
        build.response("1000001", "blocked", "05-03", status=403),
    ]
    return ApiCollector(
        create_df(spark, "responses", responses), retailer="Zed", currency="EUR"
    )


def test_setup_is_idempotent_and_creates_views(spark, tmp_path):
    products = create_df(
        spark,
        "products",
        [build.product("9"), build.product("10"), build.product("off", active=False)],
    )
    rows = [
        ("9", 1, "01-05"),
        ("9", 2, "01-31 03:00"),
        ("9", 3, "04-01"),
        ("9", 4, "06-01"),
        ("off", 5, "04-01"),
    ]
    rows += [("10", 6, None), ("10", 7, "04-01"), ("unknown", 8, "04-01")]
    prices = create_df(spark, "prices", [build.price(*row) for row in rows])

    set_up_store(Store(spark, tmp_path), products, prices, AS_OF)
    initial_mtimes = get_file_mtimes(tmp_path)
    store = Store(spark, tmp_path)
    set_up_store(store, products, prices, AS_OF)

    assert get_file_mtimes(tmp_path) == initial_mtimes
    assert_same_rows(store.read(PRODUCTS), products)
    assert_same_rows(store.read(PRICES).union(store.read(ORPHAN_PRICES)), prices)
    assert values(store.read(ORPHAN_PRICES), "product_id") == ["unknown"]
    assert [row.price for row in spark.table("latest_prices").collect()] == [6, 4]
    assert [row.price for row in spark.table("price_history").collect()] == [7, 4, 3, 5]
    assert not any(
        "2025-01-05" in path for path in spark.table("price_history").inputFiles()
    )


def test_setup_writes_nothing_on_constraint_violation(spark, tmp_path):
    products = create_df(
        spark, "products", [build.product("a"), build.product("a", brand=None)]
    )
    with pytest.raises(
        ConstraintError,
        match="brand: 1 rows break not_null; products.product_id: 2 rows break unique",
    ):
        set_up_store(Store(spark, tmp_path), products, create_df(spark, "prices", []))
    assert not get_file_mtimes(tmp_path)


def test_missing_columns_use_defaults(spark):
    pending = create_df(
        spark, "pending_prices", [build.pending_row(1, product_id="a", price=2.0)]
    )
    conformed = validation.conform_prices(
        pending.drop("omitted", "retailer", "currency", "scraped_at")
    )
    assert values(conformed, "retailer", "currency", "in_stock", "scraped_at") == [
        ("Varnwick", "GBP", None, utc_timestamp("05-01 04:00"))
    ]


def test_collection_run_is_atomic_and_idempotent(store, api, stop_at_commit):
    with stop_at_commit():
        collect_prices(store, [api])
    collection = collect_prices(store, [api])
    assert values(
        collection.runs,
        "run_ts",
        "n_products",
        "n_priced",
        "n_stored",
        "outcome",
        "broken_rules",
    ) == [
        (utc_timestamp("05-01"), 2, 1, 1, "inserted", None),
        (utc_timestamp("05-02"), 2, 2, 0, "refused", "price range"),
        (utc_timestamp("05-03"), 2, 0, 0, "no_prices", None),
    ]
    missed = values(collection.missed, "run_ts", "product_id")
    assert missed == [
        (utc_timestamp("05-01"), "b"),
        (utc_timestamp("05-03"), "a"),
        (utc_timestamp("05-03"), "b"),
    ]

    rerun = collect_prices(reopen_store(store), [api])
    assert values(rerun.runs, "outcome") == ["already_stored", "no_prices", "refused"]
    assert values(reopen_store(store).read(RUNS), "outcome") == [
        "inserted",
        "no_prices",
        "refused",
    ]
    assert values(reopen_store(store).read(PRICES)) == [
        (100, "a", "Varnwick", 5, "GBP", True, utc_timestamp("04-30")),
        (101, "a", "Zed", Decimal("1.01"), "EUR", True, utc_timestamp("05-01")),
    ]


def test_dry_run_writes_nothing(store, api, tmp_path):
    initial_mtimes = get_file_mtimes(tmp_path)
    result = collect_prices(store, [api], dry_run=True)
    assert values(result.runs, "outcome") == ["dry_run"] * 3
    assert values(result.runs, "real_outcome") == ["inserted", "no_prices", "refused"]
    assert get_file_mtimes(tmp_path) == initial_mtimes


@dataclass
class FeedCollector(Collector):
    """Custom collector that returns precomputed observations."""

    observations: DataFrame
    source: str = "feed"

    def runs(self):
        return self.observations.selectExpr(
            "retailer", "scraped_at AS run_ts"
        ).distinct()

    def observe(self, products):
        return self.observations


def test_collectors_share_price_log_and_fail_independently(spark, store, api):
    price_tag = '<meta property="product:price:amount" content="{}">'
    pages = [
        build.page("a", price_tag.format(3)),
        build.page("a", price_tag.format(4), rendered=True),
        build.page("b", price_tag.format(6)),
        build.page("b", None, status=None),
        build.page("b", price_tag.format(7), rendered=True),
    ]
    feed = create_df(
        spark,
        "prices",
        [build.price("b", 8, "05-01"), build.price("unknown", 9, "05-02")],
    ).drop("id")
    collectors = [
        api,
        PageCollector(create_df(spark, "product_pages", pages)),
        FeedCollector(feed),
    ]

    runs = collect_prices(store, collectors).runs
    assert values(store.read(PRICES), "id", "price") == [
        (100, 5),
        (101, Decimal("1.01")),
        (102, 8),
        (103, 3),
        (104, 7),
    ]
    assert values(runs.filter("source = 'feed'"), "broken_rules") == [
        None,
        "product_id foreign_key",
    ]


def test_rejected_batches_add_no_files_to_price_log(spark, store, tmp_path):
    omitted_columns = ["retailer", "currency", "in_stock", "scraped_at"]
    rows = [
        build.pending_row(1, product_id=key, price=1.0, omitted=omitted_columns)
        for key in ("a", "a ")
    ]
    appended, rejected = append_batches(store, create_df(spark, "pending_prices", rows))
    assert values(rejected) == [(1, "foreign_key", "product_id", 1)]
    assert appended.rows.isEmpty() and not get_file_mtimes(
        tmp_path / "store" / PRICES.name
    )


@pytest.mark.parametrize("published", [False, True])
def test_nightly_job_resumes_after_crash(spark, store, api, stop_at_commit, published):
    files = create_df(
        spark,
        "catalog_files",
        [build.catalog_file(f"{HEADER}new,Zed,Gel,Soap,x-1000001")],
    )
    with stop_at_commit(nth=2, published=published):
        run_nightly(reopen_store(store), files, [api])
    result = run_nightly(reopen_store(store), files, [api])
    assert values(result.latest_prices, "product_id", "price") == [
        ("a", Decimal("1.01")),
        ("new", Decimal("1.01")),
    ]
    assert values(reopen_store(store).read(PRICES), "id") == [100, 101, 102]


def test_merge_duplicates_is_atomic_and_idempotent(spark, tmp_path, stop_at_commit):
    products = [build.product(key, product="Gel") for key in "ab"]
    products += [build.product(key, product="Balm", brand=key) for key in "cd"]
    prices = [build.price(key, 1, f"01-0{i}", id=i) for i, key in enumerate("abc", 1)]
    store = create_store(spark, tmp_path, products, prices)
    with stop_at_commit():
        merging.merge_duplicates(reopen_store(store))
    assert_same_rows(reopen_store(store).read(PRICES), store.read(PRICES))

    for _ in range(2):
        merging.merge_duplicates(store)
        assert values(store.read(PRICES), "id", "product_id") == [
            (1, "a"),
            (2, "a"),
            (3, "c"),
        ]
        assert values(store.read(PRODUCTS).filter("NOT active"), "product_id") == ["b"]
        assert values(store.read(merging.MERGED_PRODUCTS)) == [("b", "a")]
        assert values(store.read(merging.HELD_PRODUCTS), "group_id", "product_id") == [
            ("c", "c"),
            ("c", "d"),
        ]


def test_listing_price_refresh_is_incremental_and_idempotent(spark, store, tmp_path):
    derived_tables.build_listing_prices(store)
    # Corrupt the price log so that any further read of it fails the test.
    (tmp_path / "inputs" / "prices.parquet").write_bytes(b"spoilt")
    common_fields = {
        "omitted": ["retailer", "currency"],
        "scraped_at": utc_timestamp("04-30"),
    }
    pending = create_df(
        spark,
        "pending_prices",
        [
            build.pending_row(1, product_id=key, price=7.0, **common_fields)
            for key in "ab"
        ],
    )
    for action in ("inserted", "replaced"):
        merged = derived_tables.refresh_listing_prices(store, pending)
        assert values(merged, "product_id", "price", "merge_action") == [
            ("a", 7, "replaced"),
            ("b", 7, action),
        ]


def test_deduplicate_log_is_atomic_and_idempotent(spark, tmp_path, stop_at_commit):
    rows = [
        (1, "01-01"),
        (1, "01-01"),
        (2, "01-01"),
        (1, None),
        (1, None),
        (1, "01-02"),
    ]
    prices = [build.price("a", *row, id=i, in_stock=None) for i, row in enumerate(rows)]
    store = create_store(spark, tmp_path, prices=prices)
    with stop_at_commit():
        maintenance.deduplicate_log(reopen_store(store))
    assert reopen_store(store).read(PRICES).count() == 6

    assert values(maintenance.deduplicate_log(store), "id", "kept_id") == [(1, 0)]
    assert_same_rows(
        store.read(PRICES), build.to_arrow_table("prices", prices[:1] + prices[2:])
    )
    assert maintenance.deduplicate_log(store).isEmpty()


def test_archiving_preserves_latest_prices_and_price_history(
    spark, tmp_path, stop_at_commit
):
    rows = [
        ("a", "01-01"),
        ("a", "01-02"),
        ("b", "01-31 03:00"),
        ("b", "01-31 03:01"),
        ("c", "01-02"),
        ("c", None),
    ]
    prices = [
        build.price(key, i, scraped_at, id=i)
        for i, (key, scraped_at) in enumerate(rows)
    ]
    store = create_store(spark, tmp_path, [build.product(key) for key in "abc"], prices)
    with stop_at_commit():
        maintenance.archive_old_prices(reopen_store(store), AS_OF)
    for _ in range(2):
        maintenance.archive_old_prices(reopen_store(store), AS_OF)

    products = store.read(PRODUCTS)
    original_prices = store.read(PRICES)
    retained_prices = reopen_store(store).read(PRICES)
    archived_prices = reopen_store(store).read(maintenance.PRICE_ARCHIVE)
    assert values(archived_prices, "id") == [0, 2, 4]
    assert_same_rows(retained_prices.union(archived_prices), original_prices)
    assert_same_rows(
        views.latest_prices(products, retained_prices),
        views.latest_prices(products, original_prices),
    )
    assert_same_rows(
        views.price_history(products, retained_prices, AS_OF),
        views.price_history(products, original_prices, AS_OF),
    )


def test_compaction_merges_files_and_preserves_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    for amount in (1, 2):
        store.append(
            PRICES, create_df(spark, "prices", [build.price("a", amount, "01-01")])
        )
    original_prices = store.read(PRICES)
    maintenance.compact_log(store, min_writes=2)
    assert len(reopen_store(store).read(PRICES).inputFiles()) == 1
    assert_same_rows(reopen_store(store).read(PRICES), original_prices)


def test_export_writes_plain_json_and_replaces_previous_export(spark, tmp_path):
    name = 'Crème "A"\\/\n\u2028'
    products = [
        build.product("007", product=name, category=""),
        build.product("b", category="a/b"),
    ]
    prices = [
        build.price("007", 2, "04-02", in_stock=None),
        build.price("007", 1, "02-01"),
    ]
    store = create_store(
        spark, tmp_path, products, [*prices, build.price("b", 3, "04-01")]
    )
    export.export_history(store, AS_OF)
    export.export_history(store, utc_timestamp("06-01"))

    export_dir = tmp_path / "store" / "exports" / "price_history"
    assert values(spark.read.json(str(export_dir)), "product_id") == ["007", "b"]
    assert len(export.list_unused_exports(store)) == 1
    paths = sorted(export_dir.rglob("*.json"))
    assert len({path.parent for path in paths}) == len(paths) == 2
    assert json.loads(paths[0].read_text("utf-8")) == {
        "product_id": "007",
        "retailer": "Varnwick",
        "product": name,
        "category": "",
        "points": [
            {"day": "2025-04-02", "price": 2, "currency": "GBP", "in_stock": None}
        ],
    }
