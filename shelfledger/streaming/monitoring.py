"""Monitor collector health from its response stream."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from shelfledger.functions.dates import shift_timestamp, utc_day
from shelfledger.operators.responses import HTTP_OK
from shelfledger.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FETCHES,
    STRING,
    TIMESTAMP,
    schema,
)
from shelfledger.sources.store import Store, Table, partition_by_day
from shelfledger.streaming.deliveries import merge_available_batches, insert_new_rows

BLOCKED_STATUSES = [403, 429]
HTTP_NOT_FOUND = 404
# Longer than a day, so that failures on consecutive nights or on the same day belong to one incident.
INCIDENT_GAP = timedelta(hours=30)

SEEN_RESPONSES = Table("seen_responses", FETCHES, partition_by_day("fetched_at"))
ERROR_RATES = Table(
    "error_rates",
    schema(
        window_start=TIMESTAMP,
        n_responses=BIGINT,
        n_failed=BIGINT,
        n_blocked=BIGINT,
        n_timeouts=BIGINT,
        failure_rate=DOUBLE,
        alarm=BOOLEAN,
    ),
)

SEEN_FAILURES = Table("seen_failures", FETCHES, partition_by_day("fetched_at"))
INCIDENTS = Table(
    "incidents",
    schema(
        part_number=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        n_failures=BIGINT,
        n_not_found=BIGINT,
    ),
    partition_by_day("last_at"),
)


def maintain_error_rates(responses: DataFrame, root: str) -> None:
    """Update ``error_rates`` over 15-minute windows sliding every 5 minutes, flagging failure rates above 50%."""

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        new_responses_df, _ = insert_new_rows(store, SEEN_RESPONSES, batch_df)
        count_exprs = {
            "n_responses": count("*"),
            "n_failed": count_if(_has_failed()),
            "n_blocked": count_if(col("status").isin(BLOCKED_STATUSES)),
            "n_timeouts": count_if(col("status").isNull()),
        }
        increments_df = (
            new_responses_df.withColumn(
                "window_start", window("fetched_at", "15 minutes", "5 minutes")["start"]
            )
            .groupBy("window_start")
            .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        )
        totals_df = (
            store.read(ERROR_RATES)
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(*[F.sum(name).alias(name) for name in count_exprs])
            .withColumn("failure_rate", col("n_failed") / col("n_responses"))
            .withColumn("alarm", col("n_failed") * 2 > col("n_responses"))
        )
        store.replace(ERROR_RATES, totals_df)

    merge_available_batches(
        responses.select(FETCHES.names), root, ERROR_RATES.name, merge_batch
    )


def maintain_incidents(responses: DataFrame, root: str) -> None:
    """Update ``incidents`` by sessionizing each part number's failures that are less than 30 hours apart."""

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        new_failures_df, days = insert_new_rows(store, SEEN_FAILURES, batch_df)
        if not days:
            return
        daily_failures_df = new_failures_df.groupBy(
            "part_number", utc_day("fetched_at")
        ).agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_failures"),
            count_if(col("status") == HTTP_NOT_FOUND).alias("n_not_found"),
        )
        lookback_start = date.fromisoformat(days[0]) - timedelta(
            days=INCIDENT_GAP.days + 1
        )
        affected_days = {
            day
            for day in store.partitions(INCIDENTS)
            if day >= lookback_start.isoformat()
        } | set(days)
        intervals_df = store.read(INCIDENTS, affected_days).unionByName(
            daily_failures_df.select(INCIDENTS.schema.names)
        )
        store.replace(INCIDENTS, _merge_incidents(intervals_df), affected_days)

    failures_df = responses.filter(col("part_number").isNotNull() & _has_failed())
    merge_available_batches(
        failures_df.select(FETCHES.names), root, INCIDENTS.name, merge_batch
    )


def _has_failed() -> Column:
    return ~col("status").eqNullSafe(HTTP_OK)


def _merge_incidents(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are under ``INCIDENT_GAP`` apart. A part number has at most two per day."""
    ordered_window = Window.partitionBy("part_number").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", col("first_at") >= shift_timestamp(max_previous_end, INCIDENT_GAP)
        )
        .withColumn("incident", count_if("opens").over(ordered_window))
        .groupBy("part_number", "incident")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_not_found").alias("n_not_found"),
        )
    )
