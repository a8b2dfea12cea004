"""Input table schemas and column lists shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
PRICE = DecimalType(8, 2)
PRICE_TOTAL = DecimalType(28, 2)
STRING = StringType()
TIMESTAMP = TimestampType()

# Product columns that a catalog file or an upsert may update.
PRODUCT_ATTRIBUTES = ["brand", "product", "category", "type", "url"]
# Output columns of every collector: a price row before its id is assigned.
OBSERVATION_COLUMNS = [
    "product_id",
    "retailer",
    "price",
    "currency",
    "in_stock",
    "scraped_at",
]
# A listing is a product at a retailer; a series is a listing's prices in one currency.
LISTING_KEYS = ["product_id", "retailer"]
SERIES_KEYS = ["product_id", "retailer", "currency"]
# Log rows are ordered by timestamp, with id (load order) as the tiebreaker.
LOG_ORDER = ["scraped_at", "id"]


def schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = schema(
    id=BIGINT,
    product_id=STRING,
    brand=STRING,
    product=STRING,
    category=STRING,
    type=STRING,
    url=STRING,
    active=BOOLEAN,
    created_at=TIMESTAMP,
)

PRICES = schema(
    id=BIGINT,
    product_id=STRING,
    retailer=STRING,
    price=PRICE,
    currency=STRING,
    in_stock=BOOLEAN,
    scraped_at=TIMESTAMP,
)

RESPONSES = schema(
    response_id=BIGINT,
    run_ts=TIMESTAMP,
    part_number=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

PRODUCT_PAGES = schema(
    fetch_id=BIGINT,
    run_ts=TIMESTAMP,
    retailer=STRING,
    product_id=STRING,
    rendered=BOOLEAN,
    status=INT,
    html=STRING,
)

CATALOG_FILES = schema(
    file_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, content=STRING
)

PENDING_PRODUCTS = schema(
    row_id=BIGINT,
    batch_id=BIGINT,
    sent_at=TIMESTAMP,
    omitted=ArrayType(STRING),
    product_id=STRING,
    brand=STRING,
    product=STRING,
    category=STRING,
    type=STRING,
    url=STRING,
)

PENDING_PRICES = schema(
    row_id=BIGINT,
    batch_id=BIGINT,
    sent_at=TIMESTAMP,
    omitted=ArrayType(STRING),
    product_id=STRING,
    retailer=STRING,
    price=DOUBLE,
    currency=STRING,
    in_stock=BOOLEAN,
    scraped_at=TIMESTAMP,
)

PRODUCT_EDITS = schema(
    edit_id=BIGINT, product_id=STRING, edit_kind=STRING, url=STRING, edited_at=TIMESTAMP
)

REDIRECTS = schema(
    redirect_id=BIGINT, from_url=STRING, to_url=STRING, seen_at=TIMESTAMP
)

# Response metadata, excluding the body.
FETCHES = schema(
    response_id=BIGINT, part_number=STRING, fetched_at=TIMESTAMP, status=INT
)

BATCH_VIOLATIONS = schema(
    batch_id=BIGINT, rule=STRING, column_name=STRING, n_rows=BIGINT
)

INPUT_TABLES = {
    "products": PRODUCTS,
    "prices": PRICES,
    "responses": RESPONSES,
    "product_pages": PRODUCT_PAGES,
    "catalog_files": CATALOG_FILES,
    "pending_products": PENDING_PRODUCTS,
    "pending_prices": PENDING_PRICES,
    "product_edits": PRODUCT_EDITS,
    "redirects": REDIRECTS,
}
