"""Resolve each product's final URL from recorded redirects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from shelfledger.operators.grouping import latest_per_group
from shelfledger.operators.skew import salted_lookup_join
from shelfledger.sources.scratch import materialize

MAX_HOPS = 20


def resolve_urls(
    products: DataFrame, redirects: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return each product's ``state`` (``no_url``, ``direct``, ``moved`` or ``unresolved``), final URL and hop count.

    Redirect loops and chains longer than ``max_hops`` are unresolved.
    """
    chains = _follow_redirects(redirects, max_hops).withColumnRenamed("from_url", "url")
    state = (
        when(coalesce("url", lit("")) == "", "no_url")
        .when(col("n_hops").isNull(), "direct")
        .when(col("n_hops") <= max_hops, "moved")
        .otherwise("unresolved")
    )
    is_resolved = state.isin("direct", "moved")
    # Products without a URL bypass the join, where they would all hash to one partition and cause skew.
    has_url = coalesce("url", lit("")) != ""
    joined = salted_lookup_join(
        products.filter(has_url), chains, ["url"], salt_by="product_id"
    )
    return joined.unionByName(
        products.filter(~has_url), allowMissingColumns=True
    ).select(
        "product_id",
        state.alias("state"),
        when(is_resolved, coalesce("to_url", "url")).alias("final_url"),
        when(is_resolved, zeroifnull("n_hops")).alias("n_hops"),
    )


def _follow_redirects(redirects: DataFrame, max_hops: int) -> DataFrame:
    """Map each redirected URL to its final target, or to an intermediate URL more than ``max_hops`` away.

    Each self-join doubles the hops covered (pointer jumping), so 20 hops take at most five joins. Only unfinished
    chains are extended. The join is salted because many chains share a target, such as the home page.
    """
    latest = latest_per_group(
        redirects, ["from_url"], ["seen_at", "redirect_id"]
    ).filter(col("to_url").isNotNull())
    chains = latest.select(
        "from_url", "to_url", lit(1).alias("n_hops"), lit(False).alias("has_ended")
    )
    for _ in range(max_hops.bit_length()):
        chains = materialize(chains.hint("rebalance"))
        pending_chains = chains.filter(~col("has_ended"))
        if pending_chains.isEmpty():
            break
        next_hops = chains.select(
            col("from_url").alias("to_url"),
            struct("to_url", "n_hops", "has_ended").alias("onward"),
        )
        extended_chains = salted_lookup_join(
            pending_chains, next_hops, ["to_url"], salt_by="from_url"
        ).select(
            "from_url",
            coalesce("onward.to_url", "to_url").alias("to_url"),
            (col("n_hops") + zeroifnull("onward.n_hops")).alias("n_hops"),
            coalesce("onward.has_ended", lit(True)).alias("has_ended"),
        )
        chains = chains.filter("has_ended").unionByName(extended_chains)
    return chains
