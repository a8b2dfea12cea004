"""Tests that store commits are atomic and never modify existing files."""

from types import SimpleNamespace

import pytest

from shelfledger.jobs.price_log import append_to_log, remove_from_log
from shelfledger.plans.price_log import price_history
from shelfledger.sources.scratch import materialize, new_scratch_path, get_scratch_root
from shelfledger.sources.store import UNDATED_PARTITION, ConcurrentCommitError, Store
from shelfledger.sources.tables import PRICES, PRODUCTS, read_table, create_working_copy
from tests import builders as build
from tests.builders import (
    get_file_mtimes,
    create_df,
    create_store,
    reopen_store,
    values,
)


def create_prices_df(spark, **timestamps_by_product):
    return create_df(
        spark,
        "prices",
        [
            build.price(product_id, 1, ts)
            for product_id, ts in timestamps_by_product.items()
        ],
    )


def test_changes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    store = Store(spark, tmp_path / "a store")
    store.replace(PRODUCTS, create_df(spark, "products", [build.product("a")]))
    store.append(PRICES, create_prices_df(spark, a="01-01"))
    assert values(store.read(PRICES), "product_id") == ["a"]
    assert (
        not reopen_store(store).has(PRODUCTS)
        and reopen_store(store).read(PRICES).isEmpty()
    )

    store.commit()
    assert [
        reopen_store(store).read(table).count() for table in (PRODUCTS, PRICES)
    ] == [1, 1]


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.append(PRICES, create_prices_df(spark, first="01-01"))
    second_writer.append(PRICES, create_prices_df(spark, second="01-01"))
    first_writer.commit()
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit()
    assert values(reopen_store(first_writer).read(PRICES), "product_id") == ["first"]


def test_date_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        prices=[build.price("cloned1", 1, "01-01"), build.price("cloned2", 1, "01-02")],
    )
    store.append(
        PRICES, create_prices_df(spark, one="01-01 23:59", two="01-02", undated=None)
    )
    mtimes_before = get_file_mtimes(tmp_path)

    store.replace(PRICES, create_prices_df(spark, new="01-02"), ["2025-01-02"])
    assert values(store.read(PRICES), "product_id") == [
        "cloned1",
        "new",
        "one",
        "undated",
    ]
    assert values(store.read(PRICES, [UNDATED_PARTITION]), "product_id") == ["undated"]
    assert not any(
        "2025-01-01" in path
        for path in store.read_from(PRICES, "2025-01-02").inputFiles()
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="outside"):
        store.replace(PRICES, create_prices_df(spark, stray="01-03"), ["2025-01-02"])


def test_date_filter_is_pushed_down_to_cloned_table(spark, tmp_path, capsys):
    store = create_store(
        spark, tmp_path, prices=[build.price(day, 1, f"01-0{day}") for day in "123"]
    )
    partition_df = store.read(PRICES, ["2025-01-02"])
    partition_df.explain("formatted")
    assert "GreaterThanOrEqual(scraped_at" in capsys.readouterr().out
    assert values(partition_df, "product_id") == ["2"]


def test_reopened_store_loads_latest_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 11):
        store.properties["count"] = version
        store.commit()
        assert (reopen_store(store).version, reopen_store(store).properties) == (
            version,
            {"count": version},
        )


def test_unused_folders_lists_overwritten_and_uncommitted_data(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append(PRICES, create_prices_df(spark, kept="01-01", replaced="01-02"))
    store.replace(PRICES, create_prices_df(spark, new="01-02"), ["2025-01-02"])
    store.commit()
    reopen_store(store).append(PRICES, create_prices_df(spark, abandoned="01-03"))
    unused_df = spark.read.option("recursiveFileLookup", True).parquet(
        *store.unused_folders()
    )
    assert values(unused_df, "product_id") == ["abandoned", "replaced"]


def test_working_copy_does_not_modify_source_store(spark, tmp_path):
    store = create_store(spark, tmp_path, prices=[build.price("cloned", 1, "01-01")])
    store.append(PRICES, create_prices_df(spark, written="01-02"))
    store.commit()
    mtimes_before = get_file_mtimes(tmp_path)

    working_copy = create_working_copy(spark, store.root, PRICES)
    working_copy.replace(PRICES, create_prices_df(spark, new="01-01"), ["2025-01-01"])
    working_copy.commit()
    assert values(read_table(spark, working_copy.root, "prices"), "product_id") == [
        "new",
        "written",
    ]
    assert values(read_table(spark, store.root, "prices"), "product_id") == [
        "cloned",
        "written",
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_price_history_prunes_partitions_outside_window(spark, tmp_path):
    store = create_store(spark, tmp_path, [build.product("old"), build.product("new")])
    store.replace(PRICES, create_prices_df(spark, old="01-30", new="01-31 03:01"))
    store.commit()
    history_df = price_history(spark, store.root)
    assert values(history_df, "product_id") == ["new"]
    assert not any("2025-01-30" in path for path in history_df.inputFiles())


def test_deleted_row_id_is_not_reused(spark, tmp_path):
    store = create_store(spark, tmp_path, prices=[build.price("a", 1, "01-01", id=7)])
    remove_from_log(store, store.read(PRICES))
    store.commit()
    assert append_to_log(
        reopen_store(store),
        create_prices_df(spark, b="01-01").drop("id"),
        ["product_id"],
    ).ids == range(8, 9)


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/")
    materialize(spark.range(1))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
