"""Match responses to products and report priced and missed products for each collection run.

A run is one distinct ``run_ts``. Products are joined to responses on the part number in their URL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfledger.functions.text import part_number
from shelfledger.operators.responses import RESPONSE_KEY
from shelfledger.operators.sequences import with_sequence_columns, number_rows
from shelfledger.operators.skew import join_summary, salted_join
from shelfledger.operators.views import active_products
from shelfledger.sources.scratch import materialize

NAMES_PER_LINE = 100


def part_numbers(products: DataFrame) -> DataFrame:
    """Return each product's part number and the number of products that share it."""
    product_parts = products.select(
        "product_id", "active", part_number(col("url")).alias("part_number")
    )
    with_counts = join_summary(
        product_parts,
        product_parts.groupBy("part_number").count(),
        ["part_number"],
        "left",
    )
    return with_counts.select(
        *product_parts.columns, zeroifnull("count").alias("n_sharing")
    )


def distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct run timestamps."""
    return df.select("run_ts").distinct()


def tracked_products(products: DataFrame) -> DataFrame:
    """Return active products with their ``part_number``, which is null if the URL has none."""
    return active_products(products).withColumn("part_number", part_number(col("url")))


def expected_lookups(products: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join active products with runs, since each run is expected to price every active product."""
    return salted_join(tracked_products(products), runs, keys=[], salt_by="product_id")


def response_lookup(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the response count and the latest response's ID and status per run and active product."""
    response_stats = responses.groupBy(*RESPONSE_KEY).agg(
        count_distinct("response_id").alias("n_answers"),
        F.max("response_id").alias("response_id"),
        max_by("status", "response_id").alias("status"),
    )
    joined = join_summary(
        expected_lookups(products, distinct_runs(responses)),
        response_stats,
        RESPONSE_KEY,
        "left",
    )
    n_responses = zeroifnull("n_answers").alias("n_answers")
    return joined.select(
        "run_ts", "product_id", "part_number", n_responses, "response_id", "status"
    )


def priced_products(products: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Join active products to each run's responses that have an offer, keeping the columns of both."""
    return tracked_products(products).join(
        latest_responses.filter(col("offer").isNotNull()), "part_number"
    )


def price_observations(priced: DataFrame, retailer: str, currency: str) -> DataFrame:
    """Build one observation per run and priced product, timestamped at the run's start. Prices are not yet rounded."""
    return priced.select(
        "product_id",
        lit(retailer).alias("retailer"),
        col("offer").alias("price"),
        lit(currency).alias("currency"),
        "in_stock",
        col("run_ts").alias("scraped_at"),
    )


def run_summary(
    products: DataFrame, runs: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count active, priced and missed products per run. ``observations`` must include the columns of ``runs``."""
    n_products = active_products(products).agg(count("*")).scalar()
    n_priced = zeroifnull("count")
    return runs.join(
        observations.groupBy(runs.columns).count(), runs.columns, "left"
    ).select(
        *runs.columns,
        n_products.alias("n_products"),
        n_priced.alias("n_priced"),
        (n_products - n_priced).alias("n_missing"),
    )


def missed_products(
    products: DataFrame, runs: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return active products with no observation, per run. ``observations`` must include the columns of ``runs``."""
    run_set = collect_set(struct(*runs.columns))
    priced_runs = observations.groupBy("product_id").agg(run_set.alias("priced_in"))
    failed = _with_failed_runs(
        active_products(products).join(priced_runs, "product_id", "left"),
        runs.agg(run_set),
    )
    return failed.select("run.*", "product_id", "product")


def collection_rejects(
    products: DataFrame, runs: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Return each run's unpriced active products with a reason: ``no_part_number``, ``no_data`` or ``no_price``.

    Responses are aggregated per part number and joined to the catalogue once. Only failed runs are exploded into rows.
    """
    has_offer = col("offer").isNotNull()
    runs_by_part = (
        latest_responses.filter(col("in_stock").isNotNull())
        .groupBy("part_number")
        .agg(
            collect_list(when(has_offer, col("run_ts"))).alias("priced_in"),
            collect_list(when(~has_offer, col("run_ts"))).alias("unpriced_in"),
        )
    )
    joined = join_summary(
        tracked_products(products), runs_by_part, ["part_number"], "left"
    )
    reason = _reject_reason(has_entry=array_contains("unpriced_in", col("run")))
    failed = _with_failed_runs(joined, runs.agg(collect_set("run_ts")))
    return failed.select(
        col("run").alias("run_ts"), "product_id", "product", "part_number", reason
    )


def missing_names(
    missed: DataFrame,
    names_per_line: int = NAMES_PER_LINE,
    run_key: Sequence[str] = ("run_ts",),
) -> DataFrame:
    """Return each run's missed product names, sorted and batched into lines to limit row size."""
    names = materialize(missed.select(*run_key, "product", "product_id"))
    numbered = with_sequence_columns(
        names, run_key, ["product", "product_id"], col("product")
    )
    line_no = floor((col("position") - 1) / names_per_line) + 1
    return numbered.groupBy(*run_key, line_no.alias("line_no")).agg(
        count("*").alias("n_names"),
        array_join(sort_array(collect_list("product")), ", ").alias("names"),
    )


def stock_status(products: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Return each active product's last known availability and its observed and out-of-stock run counts."""
    stock_by_part = (
        latest_responses.filter(col("in_stock").isNotNull())
        .groupBy("part_number")
        .agg(
            F.max("run_ts").alias("last_run_ts"),
            max_by("in_stock", "run_ts").alias("in_stock"),
            count("*").alias("n_runs"),
            count_if(~col("in_stock")).alias("n_out"),
        )
    )
    joined = join_summary(
        tracked_products(products), stock_by_part, ["part_number"], "left"
    )
    return joined.select(
        "product_id", "last_run_ts", "in_stock", "n_runs", "n_out"
    ).fillna(0)


def failing_products(
    products: DataFrame, latest_responses: DataFrame, min_streak: int = 3
) -> DataFrame:
    """Return active products with no price in at least the last ``min_streak`` runs.

    Runs that priced no products are treated as blocked and ignored. A streak is the number of runs
    since the product's last price, which avoids a cross join of products and runs.
    """
    tracked = tracked_products(products)
    entries = materialize(
        latest_responses.filter(col("in_stock").isNotNull()).select(
            *RESPONSE_KEY, "offer"
        )
    )
    offers = entries.filter(col("offer").isNotNull())
    runs, n_runs = number_rows(
        distinct_runs(tracked.join(offers, "part_number")), ["run_ts"], "run_no"
    )

    has_offer = col("offer").isNotNull()
    status_by_part = (
        entries.join(runs, "run_ts")
        .groupBy("part_number")
        .agg(
            F.max(when(has_offer, col("run_no"))).alias("last_priced_no"),
            F.max(when(has_offer, col("run_ts"))).alias("last_priced_run"),
            (F.max("run_no") == n_runs).alias("has_entry_now"),
        )
    )
    first_failed_run_no = zeroifnull("last_priced_no") + 1
    return (
        join_summary(tracked, status_by_part, ["part_number"], "left")
        .withColumns(
            {"run_no": first_failed_run_no, "streak": n_runs - first_failed_run_no + 1}
        )
        .filter(col("streak") >= min_streak)
        .join(runs.withColumnRenamed("run_ts", "failing_since"), "run_no")
        .select(
            "product_id",
            "streak",
            "failing_since",
            _reject_reason(col("has_entry_now")),
            "last_priced_run",
        )
    )


def _with_failed_runs(products: DataFrame, all_runs: DataFrame) -> DataFrame:
    """Return one row per product and ``run`` missing from ``priced_in``. ``all_runs`` is one row with one array."""
    failed_runs = array_except(all_runs.scalar(), coalesce("priced_in", array()))
    return products.withColumn("run", explode(failed_runs))


def _reject_reason(has_entry: Column) -> Column:
    reason = when(col("part_number").isNull(), "no_part_number").when(
        has_entry, "no_price"
    )
    return reason.otherwise("no_data").alias("reason")
