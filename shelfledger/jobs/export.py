"""Export the recent price history as JSON for consumers that do not read the store directly."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from shelfledger.functions.text import folder_name
from shelfledger.jobs.price_log import read_recent_log
from shelfledger.operators import series
from shelfledger.schemas import BOOLEAN, DATE, PRICE, STRING, schema
from shelfledger.sources.files import SharedPath
from shelfledger.sources.store import Store
from shelfledger.sources.tables import PRODUCTS

HISTORY_DOCUMENT_SCHEMA = schema(
    product_id=STRING,
    retailer=STRING,
    product=STRING,
    category=STRING,
    points=ArrayType(schema(day=DATE, price=PRICE, currency=STRING, in_stock=BOOLEAN)),
)
_CURRENT_EXPORT_DIR = "price_history"


def export_history(store: Store, as_of: datetime) -> DataFrame:
    """Export each listing's recent history as one JSON line, and return the documents read back from the export.

    ``<store>/exports/price_history`` holds only the latest export, partitioned by category. Each export is written
    to a staging directory and then renamed, so readers never see a partial export or a mix of two.
    """
    exports_dir = _exports_path(store)
    staging_dir = exports_dir / f"draft-{uuid.uuid4().hex}"
    current_dir = exports_dir / _CURRENT_EXPORT_DIR
    documents = series.history_documents(
        store.read(PRODUCTS), read_recent_log(store, as_of)
    )
    output = documents.select(
        *HISTORY_DOCUMENT_SCHEMA.names,
        folder_name(col("category")).alias("category_folder"),
    )
    output.write.partitionBy("category_folder").json(
        str(staging_dir), ignoreNullFields=False
    )
    if current_dir.exists():
        current_dir.move_to(exports_dir / f"former-{uuid.uuid4().hex}")
    staging_dir.move_to(current_dir)
    return store.spark.read.json(str(current_dir), HISTORY_DOCUMENT_SCHEMA).select(
        HISTORY_DOCUMENT_SCHEMA.names
    )


def list_unused_exports(store: Store) -> list[str]:
    """List the directories of superseded and incomplete exports. These are not deleted automatically."""
    exports_dir = _exports_path(store)
    return [
        str(exports_dir / name)
        for name in exports_dir.names()
        if name != _CURRENT_EXPORT_DIR
    ]


def _exports_path(store: Store) -> SharedPath:
    return SharedPath(store.spark, f"{store.root}/exports")
