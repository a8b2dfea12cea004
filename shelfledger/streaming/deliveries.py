"""Read landing directories as streams and merge each micro-batch into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfledger.schemas import INPUT_TABLES
from shelfledger.sources.store import Store, Table


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an input table's schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(landing_dir))


def merge_available_batches(
    stream_df: DataFrame,
    root: str,
    job_name: str,
    merge_batch: Callable[[Store, DataFrame], None],
) -> None:
    """Merge all data that has arrived since ``job_name`` last ran into the store at ``root``, then stop.

    The checkpoint is kept inside the store. An interruption between a commit and its checkpoint replays the
    micro-batch, so ``merge_batch`` must be idempotent.
    """

    def merge_and_commit(batch_df: DataFrame, _batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        merge_batch(store, batch_df)
        store.commit()

    writer = stream_df.writeStream.foreachBatch(merge_and_commit).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=f"{root}/progress/{job_name}").awaitTermination()


def insert_new_rows(
    store: Store, table: Table, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Insert the distinct rows not already in ``table``. Return them and all day partitions present in ``df``.

    A row is returned only once, even if it is redelivered, so the result is safe to add to running totals.
    """
    df = df.select(table.schema.names)
    days = table.partitions_of(df)
    return store.append(table, df.subtract(store.read(table, days))), days
