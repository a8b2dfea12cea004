"""Column defaults, storage types and constraints, applied to batches before they are stored."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from shelfledger.functions.money import stored_price
from shelfledger.operators.skew import join_summary
from shelfledger.schemas import OBSERVATION_COLUMNS
from shelfledger.settings import DEFAULTS, Defaults

REQUIRED_PRODUCT_COLUMNS = ["product_id", "brand", "product", "category", "type"]
REQUIRED_PRICE_COLUMNS = ["product_id", "retailer", "price", "currency"]


def is_supplied(df: DataFrame, name: str) -> Column:
    """Return whether the source supplied the column for each row. An explicit null counts as supplied."""
    if name not in df.columns or "omitted" not in df.columns:
        return lit(name in df.columns)
    return ~array_contains("omitted", name).eqNullSafe(True)


def product_defaults(defaults: Defaults = DEFAULTS) -> dict[str, Column]:
    """Return the default value for each product column."""
    null_string = lit(None).cast("string")
    return {
        "product_id": null_string,
        "brand": lit(defaults.brand),
        "product": null_string,
        "category": lit(defaults.category),
        "type": lit(defaults.type),
        "url": null_string,
    }


def conform_products(pending: DataFrame, defaults: Defaults = DEFAULTS) -> DataFrame:
    """Fill the omitted columns of incoming product rows with defaults."""
    return _with_defaults(pending, product_defaults(defaults))


def conform_prices(pending: DataFrame, defaults: Defaults = DEFAULTS) -> DataFrame:
    """Fill the omitted columns of incoming price rows with defaults and cast to storage types."""
    filled = _with_defaults(
        pending,
        {
            "product_id": lit(None).cast("string"),
            "retailer": lit(defaults.retailer),
            "price": lit(None).cast("double"),
            "currency": lit(defaults.currency),
            "in_stock": lit(True),
            "scraped_at": col("sent_at"),
        },
    )
    return with_stored_price(filled.select("row_id", "batch_id", *OBSERVATION_COLUMNS))


def with_stored_price(df: DataFrame) -> DataFrame:
    """Cast ``price`` to its storage type. Out-of-range values become null and are flagged in ``overflow``."""
    price = stored_price(col("price"))
    return df.withColumns(
        {"price": price, "overflow": col("price").isNotNull() & price.isNull()}
    )


def null_violations(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count the nulls in each required column, omitting columns with none."""
    rules = {("not_null", name): col(name).isNull() for name in columns}
    # Predicate pushdown lets the scan skip files whose statistics show no nulls.
    return _count_violations(df.filter(reduce(or_, rules.values())), rules, per)


def unique_violations(df: DataFrame, column: str, per: Sequence[str] = ()) -> DataFrame:
    """Count the rows with a duplicate non-null key. The result is empty if there are none."""
    duplicates = (
        df.filter(col(column).isNotNull())
        .groupBy(*per, column)
        .count()
        .filter("count > 1")
    )
    labels = [lit("unique").alias("rule"), lit(column).alias("column_name")]
    return duplicates.groupBy(*per, *labels).agg(F.sum("count").alias("n_rows"))


def product_violations(conformed: DataFrame) -> DataFrame:
    """Count constraint violations in conformed product rows by batch, rule and column."""
    null_counts = null_violations(conformed, REQUIRED_PRODUCT_COLUMNS, per=["batch_id"])
    return null_counts.unionByName(
        unique_violations(conformed, "product_id", per=["batch_id"])
    )


def price_violations(conformed: DataFrame, products: DataFrame) -> DataFrame:
    """Count constraint violations in conformed price rows by batch, rule and column."""
    return _count_violations(
        with_known_flag(conformed, products), price_rules(), ["batch_id"]
    )


def with_known_flag(conformed: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``is_known``, which is true if the product is in the catalogue and null otherwise."""
    return conformed.join(
        products.select("product_id", lit(True).alias("is_known")), "product_id", "left"
    )


def price_rules() -> dict[tuple[str, str], Column]:
    """Return price log violation predicates, keyed by (rule, column), for the output of :func:`with_known_flag`."""
    rules = {("not_null", name): col(name).isNull() for name in REQUIRED_PRICE_COLUMNS}
    rules["not_null", "price"] &= ~col("overflow")
    rules["range", "price"] = col("overflow")
    rules["foreign_key", "product_id"] = (
        col("product_id").isNotNull() & col("is_known").isNull()
    )
    return rules


def accepted_rows(df: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the rows of batches with no violations. A single invalid row rejects the whole batch."""
    return join_summary(df, violations.select("batch_id"), ["batch_id"], "left_anti")


def orphan_keys(
    prices: DataFrame, products: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Return each product key missing from the catalogue with its row count, lowest id and latest timestamp."""
    key_stats = prices.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        F.min(id_column).alias("first_id"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    return key_stats.filter(col("product_id").isNotNull()).join(
        products, "product_id", "left_anti"
    )


def _with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {
            name: (
                when(is_supplied(df, name), col(name)).otherwise(value)
                if name in df.columns
                else value
            )
            for name, value in defaults.items()
        }
    )


def _count_violations(
    df: DataFrame, rules: Mapping[tuple[str, str], Column], per: Sequence[str]
) -> DataFrame:
    violation_exprs = [
        when(
            is_violated,
            struct(lit(rule).alias("rule"), lit(column).alias("column_name")),
        )
        for (rule, column), is_violated in rules.items()
    ]
    violations = df.select(*per, inline(array(*violation_exprs))).filter(
        col("rule").isNotNull()
    )
    return violations.groupBy(*per, "rule", "column_name").agg(
        count("*").alias("n_rows")
    )
