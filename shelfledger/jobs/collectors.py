"""Collectors that convert data fetched from retailers into price observations.

To track another retailer, subclass :class:`Collector`, define ``source``, ``runs`` and ``observe``, and
pass an instance to :func:`shelfledger.jobs.collection.collect_prices`.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from shelfledger.operators.pages import parse_pages, two_pass_prices
from shelfledger.operators.responses import decode, latest_responses
from shelfledger.operators.runs import (
    collection_rejects,
    missed_products,
    price_observations,
    priced_products,
)
from shelfledger.schemas import OBSERVATION_COLUMNS
from shelfledger.settings import DEFAULTS
from shelfledger.sources.scratch import materialize, materialize_as_parquet

API_SOURCE = "api"
_RUN_KEY = ["retailer", "run_ts"]


class Collector(ABC):
    """Base class for a price source."""

    source: str

    @abstractmethod
    def runs(self) -> DataFrame:
        """Return the distinct (``retailer``, ``run_ts``) keys of all runs, including runs with no prices.

        The optional ``version`` column must change whenever a run has new input. Runs without a version are
        always reprocessed.
        """

    @abstractmethod
    def observe(self, products: DataFrame) -> DataFrame:
        """Return one ``OBSERVATION_COLUMNS`` row per run and priced active product; ``scraped_at`` is the run timestamp."""

    def limited_to(self, runs: DataFrame) -> "Collector":
        """Return a collector that only needs to read the input for the given runs."""
        return self

    def rejects(self, products: DataFrame, runs: DataFrame) -> DataFrame:
        """Return each given run's unpriced active products with their name, ``part_number`` and ``reason``."""
        missed = missed_products(
            products,
            runs,
            self.observe(products).withColumnRenamed("scraped_at", "run_ts"),
        )
        return missed.withColumns(
            {"part_number": lit(None).cast("string"), "reason": lit("no_data")}
        )

    def offers(self, products: DataFrame) -> DataFrame:
        """Return the report fields for each observation: run, product name, ``offer``, ``display`` and stock flag."""
        observations = self.observe(products).join(
            products.select("product_id", "product"), "product_id"
        )
        amount_columns = {
            "offer": col("price").cast("double"),
            "display": lit(None).cast("double"),
        }
        return observations.withColumns({"run_ts": col("scraped_at"), **amount_columns})


@dataclass(frozen=True)
class ApiCollector(Collector):
    """Collects prices from the stored responses of one retailer's product API."""

    responses: DataFrame
    retailer: str = DEFAULTS.retailer
    currency: str = DEFAULTS.currency
    source: str = API_SOURCE

    @cached_property
    def answers(self) -> DataFrame:
        """The latest response per run and part number, materialized so that each body is parsed only once."""
        return materialize_as_parquet(latest_responses(decode(self.responses)))

    def runs(self) -> DataFrame:
        versions = self.responses.groupBy("run_ts").agg(
            aggregate_checksum("response_id")
        )
        return versions.withColumn("retailer", lit(self.retailer))

    def observe(self, products: DataFrame) -> DataFrame:
        return price_observations(
            priced_products(products, self.answers), self.retailer, self.currency
        )

    def limited_to(self, runs: DataFrame) -> "ApiCollector":
        return replace(self, responses=self.responses.join(runs, "run_ts", "left_semi"))

    def rejects(self, products: DataFrame, runs: DataFrame) -> DataFrame:
        return collection_rejects(products, runs, self.answers).withColumn(
            "retailer", lit(self.retailer)
        )

    def offers(self, products: DataFrame) -> DataFrame:
        return priced_products(products, self.answers).withColumn(
            "retailer", lit(self.retailer)
        )


@dataclass(frozen=True)
class PageCollector(Collector):
    """Collects prices from stored product pages, falling back from the static HTML to the browser-rendered page."""

    pages: DataFrame
    currency: str = DEFAULTS.currency
    source: str = "pages"

    @cached_property
    def readings(self) -> DataFrame:
        """The parsed pages, materialized so that run reports do not parse them again."""
        return materialize(parse_pages(self.pages))

    def runs(self) -> DataFrame:
        return self.pages.groupBy(_RUN_KEY).agg(aggregate_checksum("fetch_id"))

    def observe(self, products: DataFrame) -> DataFrame:
        prices = two_pass_prices(products, self.readings).filter(
            col("price").isNotNull()
        )
        return prices.withColumns(
            {"currency": lit(self.currency), "scraped_at": col("run_ts")}
        ).select(OBSERVATION_COLUMNS)

    def limited_to(self, runs: DataFrame) -> "PageCollector":
        return replace(self, pages=self.pages.join(runs, _RUN_KEY, "left_semi"))


def aggregate_checksum(*columns: str) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order."""
    return xxhash64(count("*"), F.sum(F.hash(*columns))).alias("version")
