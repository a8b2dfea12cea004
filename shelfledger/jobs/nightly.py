"""The end-to-end nightly job: seed the catalogue, collect prices and register the views."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfledger.jobs.catalog import Seeding, seed_files
from shelfledger.jobs.collection import Collection, collect_prices
from shelfledger.jobs.collectors import Collector
from shelfledger.jobs.live_views import LiveViews
from shelfledger.operators.views import latest_prices
from shelfledger.settings import DEFAULTS, Defaults
from shelfledger.sources.store import Store
from shelfledger.sources.tables import PRICES, PRODUCTS


@dataclass(frozen=True)
class NightlyResult:
    """The seeding and collection results of a nightly run, and the latest prices after it."""

    seeding: Seeding
    collection: Collection
    latest_prices: DataFrame


def run_nightly(
    store: Store,
    files: DataFrame,
    collectors: Sequence[Collector],
    defaults: Defaults = DEFAULTS,
    report_to: str | None = None,
) -> NightlyResult:
    """Seed the catalogue and then collect prices, so that collection picks up new products and changed URLs.

    Safe to rerun after an interruption: seeding is idempotent, and no price is stored twice.
    """
    seeding = seed_files(store, files, defaults)
    collection = collect_prices(store, collectors, report_to=report_to)
    LiveViews(store)
    return NightlyResult(
        seeding, collection, latest_prices(store.read(PRODUCTS), store.read(PRICES))
    )
