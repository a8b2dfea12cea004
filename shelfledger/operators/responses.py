"""Decode retailer API responses.

Response bodies account for most of the table's size, so they are parsed on read and dropped before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_distinct,
    explode,
    from_json,
    inline,
    lag,
    lead,
    max_by,
    size,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    when,
    zeroifnull,
)

from shelfledger.functions import api_json
from shelfledger.operators.grouping import latest_per_group
from shelfledger.sources.scratch import materialize_as_parquet

HTTP_OK = 200
RESPONSE_KEY = ["run_ts", "part_number"]


def response_entries(responses: DataFrame) -> DataFrame:
    """Classify each distinct response as ``http_error``, ``bad_json``, ``no_entry``, or ``ok`` with entry details."""
    has_entry = size("entry") > 0
    state = (
        when(~col("status").eqNullSafe(HTTP_OK), "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(has_entry, "ok")
        .otherwise("no_entry")
    )
    classified = _parse(responses).select(
        "response_id",
        state.alias("state"),
        when(has_entry, array_size(api_json.all_entries(col("document")))).alias(
            "n_entries"
        ),
        api_json.json_string(col("entry")["name"]).alias("entry_name"),
        when(
            has_entry, zeroifnull(array_size(api_json.price_list(col("entry"))))
        ).alias("n_prices"),
    )
    return classified.distinct()


def decode(responses: DataFrame) -> DataFrame:
    """Extract ``offer``, ``display`` and ``in_stock`` from each response; all are null if it has no entry."""
    parsed = _parse(responses).withColumn("prices", api_json.price_list(col("entry")))
    decoded_fields = struct(
        api_json.offer_amount(col("prices")).alias("offer"),
        api_json.display_amount(col("prices")).alias("display"),
        when(size("entry") > 0, api_json.is_buyable(col("entry"))).alias("in_stock"),
    )
    # The generator blocks predicate pushdown, so filtering on these columns does not re-parse the body.
    return parsed.withColumn("reading", decoded_fields).select(
        "response_id", *RESPONSE_KEY, inline(array("reading"))
    )


def offer_prices(responses: DataFrame) -> DataFrame:
    """Return the selling price, list price and stock flag of each distinct response that has an entry."""
    return (
        decode(responses)
        .filter(col("in_stock").isNotNull())
        .drop(*RESPONSE_KEY)
        .distinct()
    )


def latest_responses(decoded: DataFrame) -> DataFrame:
    """Return the latest response for each run and part number, even if the request failed."""
    return latest_per_group(
        decoded.filter(col("part_number").isNotNull()), RESPONSE_KEY, ["response_id"]
    )


def listed_names(responses: DataFrame) -> DataFrame:
    """Return the latest non-null name for each part number as ``listed_name``."""
    name = api_json.json_string(col("entry")["name"])
    entry_names = _parse(responses).select(
        "part_number", "response_id", name.alias("name")
    )
    latest_name = max_by("name", when(col("name").isNotNull(), col("response_id")))
    return entry_names.groupBy("part_number").agg(latest_name.alias("listed_name"))


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report each run's entry fields and their JSON types, flagging those that appear or disappear."""
    field_types = transform_values("entry", lambda _, value: api_json.json_type(value))
    schemas = _parse(responses).select(
        "response_id", "run_ts", to_json(field_types).alias("shape")
    )
    # Entries have few distinct schemas, so count responses per schema before exploding the fields.
    schema_counts = materialize_as_parquet(
        schemas.groupBy("run_ts", "shape").agg(count_distinct("response_id").alias("n"))
    )
    schema_counts = schema_counts.withColumn(
        "shape", from_json("shape", "map<string,string>")
    ).filter(size("shape") > 0)
    field_counts = (
        schema_counts.select(
            "run_ts", "n", explode("shape").alias("member", "json_type")
        )
        .groupBy("run_ts", "member", "json_type")
        .agg(F.sum("n").alias("n_responses"))
    )
    totals = schema_counts.groupBy("run_ts").agg(F.sum("n").alias("n_with_entry"))
    latest_run_ts = totals.agg(F.max("run_ts")).scalar()
    field_window = Window.partitionBy("member", "json_type").orderBy("run_ts")
    return field_counts.join(totals, "run_ts").select(
        *field_counts.columns,
        (col("n_responses") / col("n_with_entry")).alias("share"),
        lag("run_ts").over(field_window).isNull().alias("is_new"),
        (
            lead("run_ts").over(field_window).isNull() & (col("run_ts") < latest_run_ts)
        ).alias("is_gone"),
    )


def _parse(responses: DataFrame) -> DataFrame:
    document = when(col("status") == HTTP_OK, try_parse_json("body"))
    return responses.withColumn("document", document).withColumn(
        "entry", api_json.first_entry(col("document"))
    )
