"""Jobs that append to the price log from collection runs and from batches submitted by other tools."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from shelfledger.jobs.collectors import Collector, aggregate_checksum
from shelfledger.jobs.concurrency import run_concurrently
from shelfledger.jobs.price_log import AppendResult, append_to_log
from shelfledger.jobs.run_record import (
    RUN_COLUMNS,
    RUN_KEY,
    RUN_PRICES,
    RUN_PRODUCT_KEY,
    differs_from_stored,
    read_run_prices,
    store_run_prices,
)
from shelfledger.operators import validation
from shelfledger.operators.run_reports import build_report_lines
from shelfledger.operators.views import active_products
from shelfledger.schemas import BATCH_VIOLATIONS, BIGINT, BOOLEAN, PRICE, STRING, schema
from shelfledger.settings import DEFAULTS, Defaults
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.store import Store, Table, partition_by_day
from shelfledger.sources.tables import PRODUCTS

log = logging.getLogger(__name__)

RUNS = Table(
    "runs",
    schema(
        **RUN_COLUMNS,
        **dict.fromkeys(
            ["n_products", "n_priced", "n_missing", "n_stored", "n_conflicts"], BIGINT
        ),
        outcome=STRING,
        broken_rules=STRING,
        version=BIGINT,
        catalog_version=BIGINT,
    ),
)
MISSED_PRODUCTS = Table(
    "missed_products",
    schema(
        **RUN_COLUMNS,
        product_id=STRING,
        product=STRING,
        part_number=STRING,
        reason=STRING,
    ),
    partition_by_day("run_ts"),
)
UNAPPLIED_PRICES = Table(
    "unapplied_prices",
    schema(
        **RUN_COLUMNS,
        product_id=STRING,
        reason=STRING,
        price=PRICE,
        in_stock=BOOLEAN,
        stored_id=BIGINT,
    ),
    partition_by_day("run_ts"),
)
REFUSED_PRICE_BATCHES = Table("refused_price_batches", BATCH_VIOLATIONS)

_OFFER_COLUMNS = [
    "retailer",
    "run_ts",
    "product_id",
    "product",
    "offer",
    "display",
    "in_stock",
]


@dataclass(frozen=True)
class Collection:
    """The result of a price collection, or the expected result in a dry run."""

    runs: DataFrame
    """Counts and ``outcome`` per run. A dry run adds ``real_outcome``, the outcome a real run would have."""
    missed: DataFrame
    """Active products that still have no price in the processed runs, each with a ``reason``."""
    unapplied: DataFrame
    """Prices from the processed runs that were not stored: a ``conflict`` with a stored row, or ``refused``."""
    added: AppendResult | None
    """The rows appended to the price log; None in a dry run."""
    collectors: list[Collector]
    """The collectors filtered to the processed runs, including any cached parse results."""


def collect_prices(
    store: Store,
    collectors: Sequence[Collector],
    dry_run: bool = False,
    report_to: str | None = None,
    revisit: bool = False,
) -> Collection:
    """Collect prices for active products from every collector and append each valid run's new rows.

    A run's outcome is the first match among ``no_products``, ``refused`` (a row violates a constraint),
    ``inserted``, ``already_stored`` and ``no_prices``. Stored rows are immutable: a late response backfills a
    missing price, and one that differs from a stored price is reported as a conflict. Rows and reports are
    committed atomically.

    A run is reprocessed only if it has new input, or if it stored nothing and the catalogue has changed.
    ``revisit`` forces all runs to be processed, as does ``report_to``, a new Parquet folder for each run's
    full report. A dry run does not write to any table.
    """
    products = store.read(PRODUCTS)
    n_products, catalog_version = (
        active_products(products)
        .agg(count("*"), aggregate_checksum("product_id", "url"))
        .first()
    )
    input_runs = materialize_as_parquet(
        _list_runs(
            collectors,
            store.read(RUNS),
            catalog_version,
            revisit or report_to is not None,
        )
    )
    due_runs = input_runs.filter("is_due")
    partitions = RUN_PRICES.partitions_of(due_runs)
    runs_by_collector = [
        due_runs.filter(col("collector") == index).select("retailer", "run_ts")
        for index in range(len(collectors))
    ]
    collectors = [
        collector.limited_to(runs)
        for collector, runs in zip(collectors, runs_by_collector)
    ]

    def union_collector_outputs(
        get_output: Callable[[Collector, DataFrame], DataFrame],
    ) -> DataFrame:
        outputs = [
            get_output(collector, runs).withColumn("source", lit(collector.source))
            for collector, runs in zip(collectors, runs_by_collector)
        ]
        return reduce(DataFrame.unionByName, outputs)

    stored_prices = read_run_prices(store, partitions).join(
        due_runs, RUN_KEY, "left_semi"
    )
    observations = union_collector_outputs(
        lambda collector, _: validation.with_stored_price(collector.observe(products))
    )
    joined_prices = materialize_as_parquet(
        observations.withColumn("run_ts", col("scraped_at")).join(
            stored_prices, RUN_PRODUCT_KEY, "full"
        )
    )
    evaluated_runs = materialize_as_parquet(
        _evaluate_runs(due_runs, joined_prices, products, n_products)
    )
    rejects = union_collector_outputs(
        lambda collector, runs: collector.rejects(products, runs)
    )
    missed = rejects.join(stored_prices, RUN_PRODUCT_KEY, "left_anti").select(
        MISSED_PRODUCTS.schema.names
    )
    prices_with_outcome = joined_prices.join(
        evaluated_runs.select(*RUN_KEY, "outcome"), RUN_KEY
    )
    unapplied = _get_unapplied_prices(prices_with_outcome)
    runs = _add_skipped_runs(evaluated_runs, input_runs)

    if report_to is not None:
        offers = union_collector_outputs(
            lambda collector, _: collector.offers(products).select(_OFFER_COLUMNS)
        )
        build_report_lines(
            products, evaluated_runs, offers, materialize_as_parquet(rejects), RUN_KEY
        ).write.parquet(report_to)
    if dry_run:
        outcome = lit("dry_run" if n_products else "no_products")
        dry_run_summary = runs.drop("n_stored").withColumns(
            {"real_outcome": col("outcome"), "outcome": outcome}
        )
        return Collection(dry_run_summary, missed, unapplied, None, collectors)

    def replace_run_rows(table: Table, new_rows: DataFrame) -> DataFrame:
        unchanged_rows = store.read(table, partitions).join(
            due_runs, RUN_KEY, "left_anti"
        )
        return store.replace(
            table, unchanged_rows.unionByName(new_rows), partitions
        ).join(due_runs, RUN_KEY, "left_semi")

    new_prices = prices_with_outcome.filter("outcome = 'inserted' AND stored IS NULL")
    all_runs = (
        store.read(RUNS)
        .join(due_runs, RUN_KEY, "left_anti")
        .unionByName(_with_cumulative_totals(evaluated_runs))
    )
    with store.transaction():
        append_result, stored_missed, stored_unapplied, _ = run_concurrently(
            store.spark,
            lambda: store_run_prices(store, new_prices, is_streamed=False),
            lambda: replace_run_rows(MISSED_PRODUCTS, missed),
            lambda: replace_run_rows(UNAPPLIED_PRICES, unapplied),
            lambda: store.replace(RUNS, all_runs),
        )

    log.info("stored %d prices", len(append_result.ids))
    if not store.read(UNAPPLIED_PRICES, partitions).isEmpty():
        log.warning(
            "some prices were refused or conflict; see the tables %s and %s",
            RUNS.name,
            UNAPPLIED_PRICES.name,
        )
    return Collection(runs, stored_missed, stored_unapplied, append_result, collectors)


def append_batches(
    store: Store, pending: DataFrame, defaults: Defaults = DEFAULTS
) -> tuple[AppendResult, DataFrame]:
    """Append valid price batches and return the append result and the rejected batches' violations.

    Rows are not deduplicated: a resubmitted batch is stored again.
    """
    conformed = validation.conform_prices(pending, defaults)
    with store.transaction():
        violations = store.replace(
            REFUSED_PRICE_BATCHES,
            validation.price_violations(conformed, store.read(PRODUCTS)),
        )
        append_result = append_to_log(
            store,
            validation.accepted_rows(conformed, violations).drop("overflow"),
            ["row_id"],
        )

    log.info("stored %d prices", len(append_result.ids))
    if not violations.isEmpty():
        log.warning(
            "refused some price batches; table %s says why", REFUSED_PRICE_BATCHES.name
        )
    return append_result, violations


def _list_runs(
    collectors: Sequence[Collector],
    previous_runs: DataFrame,
    catalog_version: int,
    revisit: bool,
) -> DataFrame:
    """List every collector's runs with their previous record (``earlier``) and whether to process them (``is_due``)."""

    def list_collector_runs(index: int, collector: Collector) -> DataFrame:
        runs = collector.runs()
        version = col("version") if "version" in runs.columns else lit(None)
        metadata_columns = {
            "collector": lit(index),
            "source": lit(collector.source),
            "version": version.cast(BIGINT),
        }
        return runs.withColumns(metadata_columns).select(
            "collector", *RUN_KEY, "version"
        )

    runs = reduce(
        DataFrame.unionByName,
        [
            list_collector_runs(*indexed_collector)
            for indexed_collector in enumerate(collectors)
        ],
    )
    is_outcome_current = (col("earlier.outcome") == "inserted") | (
        col("earlier.catalog_version") == catalog_version
    )
    is_unchanged = (col("version") == col("earlier.version")) & is_outcome_current
    # Runs stored before versioning have no per-product records, so reprocessing them would insert duplicates.
    is_legacy_run = (col("earlier.outcome") == "inserted") & col(
        "earlier.catalog_version"
    ).isNull()
    is_due = when(is_legacy_run, False).when(is_unchanged, revisit).otherwise(True)
    joined_runs = runs.join(
        previous_runs.select(*RUN_KEY, struct("*").alias("earlier")), RUN_KEY, "left"
    )
    return joined_runs.withColumns(
        {"catalog_version": lit(catalog_version).cast(BIGINT), "is_due": is_due}
    )


def _evaluate_runs(
    due_runs: DataFrame, joined_prices: DataFrame, products: DataFrame, n_products: int
) -> DataFrame:
    """Compute each run's counts and outcome in a single aggregation. ``n_before`` counts previously stored rows."""
    is_observed = col("overflow").isNotNull()
    is_stored = col("stored").isNotNull()
    violation_labels = [
        when(bool_or(is_observed & is_violated), f"{column} {rule}")
        for (rule, column), is_violated in sorted(
            validation.price_rules().items(), key=lambda item: item[0][::-1]
        )
    ]
    count_conditions = {
        "n_priced": is_observed,
        "n_before": is_stored,
        "n_new": ~is_stored,
        "n_conflicts": differs_from_stored(),
    }
    totals = (
        validation.with_known_flag(joined_prices, products)
        .groupBy(RUN_KEY)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            nullif(concat_ws(", ", *violation_labels), lit("")).alias("broken_rules"),
        )
    )
    outcome = (
        when(lit(n_products == 0), "no_products")
        .when(col("broken_rules").isNotNull(), "refused")
        .when(col("n_new") > 0, "inserted")
        .when(col("n_before") > 0, "already_stored")
        .otherwise("no_prices")
    )
    result_columns = {
        "n_products": lit(n_products).cast(BIGINT),
        "n_missing": n_products - col("n_priced"),
        "n_stored": when(outcome == "inserted", col("n_new")).otherwise(0),
        "outcome": outcome,
    }
    runs = due_runs.join(totals, RUN_KEY, "left").fillna(0, list(count_conditions))
    return runs.withColumns(result_columns).select(*RUNS.schema.names, "n_before")


def _get_unapplied_prices(prices_with_outcome: DataFrame) -> DataFrame:
    is_rejected = col("stored").isNull() & (col("outcome") == "refused")
    reason = when(differs_from_stored(), "conflict").when(is_rejected, "refused")
    prices_with_reason = prices_with_outcome.withColumns(
        {"reason": reason, "stored_id": col("stored.id")}
    )
    return prices_with_reason.filter(col("reason").isNotNull()).select(
        UNAPPLIED_PRICES.schema.names
    )


def _add_skipped_runs(evaluated_runs: DataFrame, input_runs: DataFrame) -> DataFrame:
    """Summarize all runs in this collection. Skipped runs carry over their previous state with no new rows stored."""
    skipped_runs = (
        input_runs.filter("NOT is_due")
        .select("earlier.*")
        .withColumn("n_stored", lit(0))
    )
    runs = evaluated_runs.drop("n_before").unionByName(
        skipped_runs.replace("inserted", "already_stored", "outcome")
    )
    return runs.drop("version", "catalog_version")


def _with_cumulative_totals(evaluated_runs: DataFrame) -> DataFrame:
    """Build rows for the runs table, with ``n_stored`` accumulated across all collections."""
    cumulative_runs = evaluated_runs.withColumn(
        "n_stored", col("n_before") + col("n_stored")
    )
    return cumulative_runs.drop("n_before").replace(
        "already_stored", "inserted", "outcome"
    )
