"""Builders for small test inputs. All names, URLs, response bodies and pages are synthetic."""

import json
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfledger.schemas import INPUT_TABLES
from shelfledger.sources.store import Store
from shelfledger.sources.tables import PRICES, PRODUCTS, table_path

_id_counter = count(1)


def utc_timestamp(value):
    """Parse a string like '05-01 03:00' as a UTC timestamp in 2025. Return datetimes and None unchanged."""
    return (
        datetime.fromisoformat(f"2025-{value}").replace(tzinfo=timezone.utc)
        if isinstance(value, str)
        else value
    )


def product(product_id, **columns):
    defaults = {
        "brand": "Acme",
        "product": f"Item {product_id}",
        "category": "Soap",
        "type": "own",
        "active": True,
    }
    return {"id": next(_id_counter), "product_id": product_id, **defaults, **columns}


def price(product_id, amount, timestamp, **columns):
    defaults = {
        "retailer": "Varnwick",
        "currency": "GBP",
        "in_stock": True,
        "scraped_at": utc_timestamp(timestamp),
    }
    return {
        "id": next(_id_counter),
        "product_id": product_id,
        "price": Decimal(f"{amount:.2f}"),
        **defaults,
        **columns,
    }


def response_body(offer, display=None, **members):
    amounts = {"Display": display, "Offer": offer}
    prices = [
        {"usage": usage, "value": value}
        for usage, value in amounts.items()
        if value is not None
    ]
    return json.dumps({"catalogEntryView": [{"price": prices, **members}]})


def response(part_number, body_text, run_timestamp="05-01 03:00", **columns):
    defaults = {
        "run_ts": utc_timestamp(run_timestamp),
        "fetched_at": utc_timestamp(run_timestamp),
        "status": 200,
    }
    return {
        "response_id": next(_id_counter),
        "part_number": part_number,
        "body": body_text,
        **defaults,
        **columns,
    }


def page(product_id, html, **columns):
    defaults = {
        "run_ts": utc_timestamp("05-01 03:00"),
        "retailer": "Pellomart",
        "rendered": False,
        "status": 200,
    }
    return {
        "fetch_id": next(_id_counter),
        "product_id": product_id,
        "html": html,
        **defaults,
        **columns,
    }


def catalog_file(content, timestamp="04-30 20:00", **columns):
    return {
        "file_id": next(_id_counter),
        "file_name": "range.csv",
        "received_at": utc_timestamp(timestamp),
        "content": content,
        **columns,
    }


def pending_row(batch_id, **columns):
    return {
        "row_id": next(_id_counter),
        "batch_id": batch_id,
        "sent_at": utc_timestamp("05-01 04:00"),
        **columns,
    }


def edit(product_id, kind, timestamp, url=None):
    return {
        "edit_id": next(_id_counter),
        "product_id": product_id,
        "edit_kind": kind,
        "url": url,
        "edited_at": utc_timestamp(timestamp),
    }


def redirect(from_url, to_url, timestamp="03-01"):
    return {
        "redirect_id": next(_id_counter),
        "from_url": from_url,
        "to_url": to_url,
        "seen_at": utc_timestamp(timestamp),
    }


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def create_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(data_dir, **tables):
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def write_landing_file(landing_dir, table_name, rows):
    """Write rows to a new Parquet file in a landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows), landing_dir / f"{next(_id_counter)}.parquet"
    )


def create_store(spark, base_dir, products=(), prices=()):
    """Create and commit a store containing the given rows."""
    input_dir = write_tables(base_dir / "inputs", products=products, prices=prices)
    store = Store(spark, base_dir / "store")
    for table in (PRODUCTS, PRICES):
        store.clone(table, table_path(input_dir, table.name))
    store.commit()
    return store


def reopen_store(store):
    """Open a new instance of the store to see the state visible to other readers."""
    return Store(store.spark, store.root)


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or sorted scalars for a single column. Nulls sort first."""
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    rows = sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
