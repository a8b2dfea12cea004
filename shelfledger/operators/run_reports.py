"""Build each run's full report as numbered lines."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, concat, format_string, lit, when

from shelfledger.functions.dates import minute_label
from shelfledger.operators.promotions import with_report_line
from shelfledger.operators.runs import NAMES_PER_LINE, missing_names
from shelfledger.operators.sequences import number_rows
from shelfledger.operators.views import active_products


def build_report_lines(
    products: DataFrame,
    runs: DataFrame,
    offers: DataFrame,
    rejects: DataFrame,
    run_key: Sequence[str],
) -> DataFrame:
    """Return the report's ``section``, ``product_id`` and ``line`` per run and ``line_no``, without truncation.

    The sections are ``header``, a ``product`` line for every active product in key order, ``outcome``, the
    ``missing`` names and the ``total``. Products are numbered once for all runs to avoid a per-run sort.
    """
    positions, n_products = number_rows(
        active_products(products).select("product_id"), ["product_id"], "place"
    )

    def build_section(
        name: str, df: DataFrame, line_no: Column, line: Column
    ) -> DataFrame:
        product_id = (
            col("product_id") if name == "product" else lit(None).cast("string")
        )
        columns = {
            "line_no": line_no.cast("bigint"),
            "section": lit(name),
            "product_id": product_id,
            "line": line,
        }
        return df.select(
            *run_key, *[value.alias(column) for column, value in columns.items()]
        )

    offer_lines = with_report_line(offers).select(*run_key, "product_id", "line")
    reject_lines = rejects.select(
        *run_key,
        "product_id",
        format_string("  ⚠ %s: %s", "product", _reject_message()).alias("line")
    )
    outcome_line_no = lit(n_products + 2)
    line = col("line")
    missing_line = format_string("Missing prices for: %s", "names")
    total_line = format_string(
        "Done. %d/%d products scraped.", "n_priced", "n_products"
    )
    total_line_no = outcome_line_no + ceil(col("n_missing") / NAMES_PER_LINE) + 1
    sections = [
        build_section("header", runs, lit(1), minute_label("run_ts")),
        build_section(
            "product",
            offer_lines.unionByName(reject_lines).join(positions, "product_id"),
            col("place") + 1,
            line,
        ),
        build_section("outcome", runs, outcome_line_no, col("outcome")),
        build_section(
            "missing",
            missing_names(rejects, run_key=run_key),
            outcome_line_no + col("line_no"),
            missing_line,
        ),
        build_section(
            "total", runs.filter("n_products > 0"), total_line_no, total_line
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _reject_message() -> Column:
    no_data_message = concat(lit("API returned no data (PN: "), "part_number", lit(")"))
    return (
        when(col("reason") == "no_part_number", "no part number in URL")
        .when(col("reason") == "no_price", "no price in API response")
        .otherwise(coalesce(no_data_message, lit("no data")))
    )
