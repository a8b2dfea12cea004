"""Keep the SQL views ``latest_prices`` and ``price_history`` in sync with a store."""

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.price_log import read_recent_log
from shelfledger.operators import views
from shelfledger.sources.store import Contents, Store
from shelfledger.sources.tables import PRICES, PRODUCTS

# The cached DataFrame backing each session's ``latest_prices`` view.
_VIEW_CACHE: dict[SparkSession, DataFrame] = {}


class LiveViews:
    """Registers both views in the store's session and refreshes them after each commit by this application.

    The history goes back 90 days from ``clock``, or from query time if ``clock`` is None. A session has only one
    pair of views, so registering them for another store detaches them from the previous one.
    """

    def __init__(self, store: Store, clock: datetime | None = None):
        self._spark = store.spark
        self._root = store.root
        self._clock = clock
        self._contents: Contents | None = None
        self._newest_rows: DataFrame | None = None
        self._define(store)
        store.follow(self.refresh)

    def set_clock(self, clock: datetime | None) -> None:
        """Set the as-of time for the history and refresh the views."""
        self._clock = clock
        self.refresh()

    def refresh(self) -> None:
        """Refresh the views to the latest commit. Callers only need this for commits by another application."""
        self._define(Store(self._spark, self._root))

    def _define(self, store: Store) -> None:
        products = store.read(PRODUCTS)
        views.create_latest_prices_view(products, self._contenders(store))
        recent_prices = read_recent_log(
            store, self._clock or datetime.now(timezone.utc)
        )
        views.create_price_history_view(products, recent_prices, self._clock)

    def _contenders(self, store: Store) -> DataFrame:
        """Return the candidate log rows for each product's latest price.

        Data files are immutable, so the first read caches the latest row per product and later reads only union
        in the rows appended since. A commit that rewrites any part of the log invalidates the cache.
        """
        if (
            self._contents
            and (appended := store.appended_since(PRICES, self._contents)) is not None
        ):
            return self._newest_rows.unionByName(appended)
        if self._spark in _VIEW_CACHE:
            _VIEW_CACHE.pop(self._spark).unpersist()
        self._newest_rows = views.latest_price_rows(store.read(PRICES)).persist(
            StorageLevel.DISK_ONLY
        )
        self._contents, _VIEW_CACHE[self._spark] = (
            store.contents(PRICES),
            self._newest_rows,
        )
        return self._newest_rows
