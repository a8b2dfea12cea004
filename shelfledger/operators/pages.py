"""Extract prices from stored product pages, for retailers without an API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from shelfledger.functions import html
from shelfledger.operators.responses import HTTP_OK
from shelfledger.operators.views import active_products

PRICE_PROPERTY = "product:price:amount"
AVAILABILITY_PROPERTY = "product:availability"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML into ``source`` (``meta``, ``json_ld`` or ``none``), ``price`` and ``in_stock``.

    Meta tags take precedence; structured data is parsed only when they contain no usable price.
    """
    elements = col("elements")
    meta_price = col("meta_price")
    offer = col("offer")
    price = coalesce(meta_price, html.parse_price(offer["price"]))
    source = (
        when(meta_price.isNotNull(), "meta")
        .when(price.isNotNull(), "json_ld")
        .otherwise("none")
    )
    is_out_of_stock = when(
        meta_price.isNotNull(),
        html.extract_meta_content(elements, AVAILABILITY_PROPERTY) == "out of stock",
    ).otherwise(offer["availability"].endswith("OutOfStock"))
    in_stock = when(price.isNotNull(), ~is_out_of_stock.eqNullSafe(True))
    return (
        pages.withColumn(
            "elements",
            when(col("status") == HTTP_OK, html.extract_page_elements(col("html"))),
        )
        .withColumn(
            "meta_price",
            html.parse_price(html.extract_meta_content(elements, PRICE_PROPERTY)),
        )
        .withColumn(
            "offer", when(meta_price.isNull(), html.extract_structured_offer(elements))
        )
        .withColumns({"source": source, "price": price, "in_stock": in_stock})
        .drop("html", "elements", "meta_price", "offer")
    )


def page_prices(pages: DataFrame) -> DataFrame:
    """Return the price and availability of each distinct fetch."""
    return (
        parse_pages(pages).select("fetch_id", "source", "price", "in_stock").distinct()
    )


def two_pass_prices(products: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return the latest plain page's price per run, retailer and active product.

    Falls back to the latest rendered page. ``parsed_pages`` is the output of :func:`parse_pages`.
    """
    observation = struct("fetch_id", "price", "in_stock")
    latest_pages = parsed_pages.groupBy("run_ts", "retailer", "product_id").agg(
        F.max(when(~col("rendered"), observation)).alias("plain"),
        F.max(when(col("rendered"), observation)).alias("rendered"),
    )
    has_plain_price = col("plain.price").isNotNull()
    has_rendered_price = col("rendered.price").isNotNull()
    pass_used = (
        when(has_plain_price, "plain")
        .when(has_rendered_price, "rendered")
        .otherwise("none")
    )
    return (
        latest_pages.join(active_products(products).select("product_id"), "product_id")
        .withColumn(
            "used",
            when(has_plain_price, col("plain")).when(
                has_rendered_price, col("rendered")
            ),
        )
        .select(
            "run_ts", "retailer", "product_id", pass_used.alias("pass_used"), "used.*"
        )
    )
