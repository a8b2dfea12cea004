"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfledger.jobs import catalog as catalog_jobs
from shelfledger.jobs import export, maintenance, merging
from shelfledger.jobs.collection import Collection, append_batches, collect_prices
from shelfledger.jobs.collectors import ApiCollector, Collector, PageCollector
from shelfledger.jobs.live_views import LiveViews
from shelfledger.jobs.nightly import run_nightly
from shelfledger.jobs.setup import set_up_store
from shelfledger.plans import (
    batches,
    catalog,
    collection,
    estimates,
    market,
    price_log,
    series,
    streams,
)
from shelfledger.session import get_submit_session
from shelfledger.settings import DEFAULTS, Defaults
from shelfledger.sources.catalog_files import read_catalog_folder
from shelfledger.sources.store import Store
from shelfledger.sources.tables import PRICES, PRODUCTS, read_files
from shelfledger.streaming import edits, ingest, monitoring, prices
from shelfledger.streaming.deliveries import read_landing_stream

Args = argparse.Namespace

# Each streaming job with the tables whose landing folders it reads, in order.
STREAMING_JOBS = {
    "latest-prices": (prices.maintain_latest_prices, ["prices"]),
    "price-drop-alerts": (prices.maintain_price_drop_alerts, ["prices"]),
    "category-daily": (prices.maintain_category_daily, ["prices"]),
    "error-rates": (monitoring.maintain_error_rates, ["responses"]),
    "incidents": (monitoring.maintain_incidents, ["responses"]),
    "edits": (edits.apply_edit_stream, ["product_edits"]),
    "url-checks": (edits.maintain_url_checks, ["product_edits", "responses"]),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of :mod:`shelfledger.plans`, by name."""
    return {
        name: function
        for module in (
            batches,
            catalog,
            collection,
            estimates,
            market,
            price_log,
            series,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)
    args.run(spark or get_submit_session(), args)


def _setup(spark: SparkSession, args: Args) -> None:
    """Create a store, empty or from existing Parquet rows."""
    store = Store(spark, args.store)
    products = (
        read_files(spark, args.products, "products")
        if args.products
        else store.read(PRODUCTS)
    )
    price_rows = (
        read_files(spark, args.prices, "prices") if args.prices else store.read(PRICES)
    )
    set_up_store(store, products, price_rows)


def _seed(spark: SparkSession, args: Args) -> None:
    """Upsert a folder of catalogue CSV files."""
    seeding = catalog_jobs.seed_folder(
        _open_store(spark, args), args.folder, defaults=_build_defaults(args)
    )
    _show("Refused files", seeding.files.filter(col("outcome") != "accepted"), args)


def _collect(spark: SparkSession, args: Args) -> None:
    """Price the active products from fetched responses and pages, and append the prices."""
    collectors = _build_collectors(spark, args)
    _show_collection(
        collect_prices(
            _open_store(spark, args),
            collectors,
            args.dry_run,
            args.output,
            args.revisit,
        ),
        args,
    )


def _nightly(spark: SparkSession, args: Args) -> None:
    """Seed from a folder of CSV files and then collect. Safe to run again after a stop."""
    files = read_catalog_folder(spark, args.folder)
    night = run_nightly(
        _open_store(spark, args),
        files,
        _build_collectors(spark, args),
        _build_defaults(args),
        args.output,
    )
    _show(
        "Refused files", night.seeding.files.filter(col("outcome") != "accepted"), args
    )
    _show_collection(night.collection, args)


def _upsert(spark: SparkSession, args: Args) -> None:
    """Merge pending batches of product rows."""
    pending = read_files(spark, args.path, "pending_products")
    _show(
        "Refused batches",
        catalog_jobs.upsert_batches(
            _open_store(spark, args), pending, _build_defaults(args)
        ),
        args,
    )


def _append(spark: SparkSession, args: Args) -> None:
    """Append pending batches of price rows."""
    _, refused = append_batches(
        _open_store(spark, args),
        read_files(spark, args.path, "pending_prices"),
        _build_defaults(args),
    )
    _show("Refused batches", refused, args)


def _edit(spark: SparkSession, args: Args) -> None:
    """Apply URL changes and deactivations."""
    catalog_jobs.apply_edits(
        _open_store(spark, args), read_files(spark, args.path, "product_edits")
    )


def _resolve_urls(spark: SparkSession, args: Args) -> None:
    """Follow recorded redirects and store the final URLs."""
    resolved = catalog_jobs.cache_resolved_urls(
        _open_store(spark, args), read_files(spark, args.path, "redirects")
    )
    _show("Products", resolved.groupBy("state").count(), args)


def _merge_duplicates(spark: SparkSession, args: Args) -> None:
    """Fold products that track the same item into one, with one price history."""
    _show(
        "Products",
        merging.merge_duplicates(_open_store(spark, args)).groupBy("role").count(),
        args,
    )


def _ingest(spark: SparkSession, args: Args) -> None:
    """Add the response files that have landed since the last call to the price log."""
    responses = read_landing_stream(spark, args.folder, "responses", args.max_files)
    ingest.ingest_responses(
        responses, _open_store(spark, args).root, args.retailer, args.currency
    )


def _stream(spark: SparkSession, args: Args) -> None:
    """Bring a streamed table up to date with the files that have landed since the last call."""
    job, tables = STREAMING_JOBS[args.job]
    if len(args.folders) != len(tables):
        raise SystemExit(
            f"{args.job} needs a landing folder for each of: {', '.join(tables)}"
        )
    landings = [
        read_landing_stream(spark, folder, table, args.max_files)
        for folder, table in zip(args.folders, tables)
    ]
    job(*landings, _open_store(spark, args).root)


def _dedup(spark: SparkSession, args: Args) -> None:
    """Remove twice-loaded rows from the price log."""
    _show("Removed rows", maintenance.deduplicate_log(_open_store(spark, args)), args)


def _archive(spark: SparkSession, args: Args) -> None:
    """Move the rows that neither view needs to the archive."""
    maintenance.archive_old_prices(_open_store(spark, args), args.as_of)


def _compact(spark: SparkSession, args: Args) -> None:
    """Merge the small files that frequent appends leave in the price log."""
    maintenance.compact_log(_open_store(spark, args))


def _export(spark: SparkSession, args: Args) -> None:
    """Publish the 90-day history as JSON documents in the store's folder exports/price_history."""
    export.export_history(_open_store(spark, args), args.as_of)


def _unused(spark: SparkSession, args: Args) -> None:
    """List the folders that the store no longer needs. Nothing is deleted."""
    store = _open_store(spark, args)
    for folder in store.unused_folders() + export.list_unused_exports(store):
        print(folder)


def _sql(spark: SparkSession, args: Args) -> None:
    """Run Spark SQL over products, prices, latest_prices and price_history."""
    store = _open_store(spark, args)
    LiveViews(store, args.as_of)
    for table in (PRODUCTS, PRICES):
        store.read(table).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a folder of input tables or a store, which is left unchanged."""
    _write_or_show(get_named_queries()[args.name](spark, args.data_dir), args)


def _open_store(spark: SparkSession, args: Args) -> Store:
    store = Store(spark, args.store)
    if not store.has(PRODUCTS):
        raise SystemExit(
            f"{args.store} is not a store; create it with the setup command"
        )
    return store


def _build_defaults(args: Args) -> Defaults:
    return Defaults(**{name: getattr(args, name) for name in asdict(DEFAULTS)})


def _build_collectors(spark: SparkSession, args: Args) -> list[Collector]:
    collectors: list[Collector] = []
    if args.responses:
        collectors.append(
            ApiCollector(
                read_files(spark, args.responses, "responses"),
                args.retailer,
                args.currency,
            )
        )
    if args.pages:
        collectors.append(
            PageCollector(read_files(spark, args.pages, "product_pages"), args.currency)
        )
    if not collectors:
        raise SystemExit("give --responses, --pages or both")
    return collectors


def _show(title: str, rows: DataFrame, args: Args) -> None:
    print(title)
    rows.show(args.show, truncate=80)


def _show_collection(collected: Collection, args: Args) -> None:
    _show("Runs", collected.runs.orderBy(desc("run_ts")), args)
    _show("Missed products", collected.missed.orderBy(desc("run_ts"), "product"), args)
    _show(
        "Prices not stored",
        collected.unapplied.groupBy("retailer", "run_ts", "reason").count(),
        args,
    )


def _write_or_show(rows: DataFrame, args: Args) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show("Result", rows, args)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    common, defaults, fetched, landing, dated, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument(
        "--show", type=int, default=30, metavar="N", help="rows of each report to print"
    )
    for name, value in asdict(DEFAULTS).items():
        defaults.add_argument(
            f"--{name}",
            default=value,
            help=f"{name} of rows that give none (default: {value})",
        )
    fetched.add_argument(
        "--responses", metavar="PATH", help="Parquet files of API responses"
    )
    fetched.add_argument(
        "--pages", metavar="PATH", help="Parquet files of product pages"
    )
    fetched.add_argument(
        "--output",
        metavar="PATH",
        help="write every run's full report to this new Parquet folder",
    )
    landing.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="files per micro-batch (default: all new ones)",
    )
    dated.add_argument(
        "--as-of",
        type=_instant,
        default=datetime.now(timezone.utc),
        help="ISO time (default: now)",
    )
    output.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )

    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Retail price tracking on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positionals: str, options: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[common, *options]
        )
        subparser.set_defaults(run=run)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    setup = command(_setup, "store")
    setup.add_argument(
        "--products", metavar="PATH", help="Parquet files of existing products"
    )
    setup.add_argument(
        "--prices", metavar="PATH", help="Parquet files of existing prices"
    )
    command(_seed, "store", "folder", options=[defaults])
    collect = command(_collect, "store", options=[fetched, defaults])
    collect.add_argument(
        "--dry-run",
        action="store_true",
        help="report what would be stored, and write nothing",
    )
    collect.add_argument(
        "--revisit",
        action="store_true",
        help="also examine runs that have gained no input",
    )
    command(_nightly, "store", "folder", options=[fetched, defaults])
    command(_upsert, "store", "path", options=[defaults])
    command(_append, "store", "path", options=[defaults])
    command(_edit, "store", "path")
    command(_resolve_urls, "store", "path")
    command(_merge_duplicates, "store")
    command(_ingest, "store", "folder", options=[landing, defaults])
    stream = command(_stream, "store", options=[landing])
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("folders", nargs="+")
    command(_dedup, "store")
    command(_archive, "store", options=[dated])
    command(_compact, "store")
    command(_export, "store", options=[dated])
    command(_unused, "store")
    command(_sql, "store", "statement", options=[dated, output])
    query = command(_query, options=[output])
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    return parser
