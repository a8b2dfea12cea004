"""Backfill by replaying stored tables through an unmodified streaming job, one batch at a time."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.jobs.concurrency import run_concurrently
from shelfledger.sources.files import SharedPath
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.store import Store
from shelfledger.sources.tables import read_table
from shelfledger.streaming.deliveries import read_landing_stream


def replay(
    store: Store,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., None],
    batch_order: Sequence[int] = (0, 2, 1),
) -> Store:
    """Run ``job(*streams, root)`` over entire input tables and return the updated store.

    Each table is split into ``len(batch_order)`` batches by ID range. The batches arrive in the given order,
    and the job restarts from its checkpoint after each arrival.
    """
    spark = store.spark
    store.commit()
    folders = [
        _stage_batches(spark, read_table(spark, data_dir, table), len(batch_order))
        for table in tables
    ]
    for batch_index in batch_order:
        for folder in folders:
            batch_path = folder / "staged" / f"delivery={batch_index}"
            if batch_path.exists():
                batch_path.move_to(folder / "landing" / f"delivery-{batch_index}")
        job(
            *[
                read_landing_stream(spark, folder / "landing", table)
                for folder, table in zip(folders, tables)
            ],
            store.root,
        )
    return Store(spark, store.root)


def _stage_batches(spark: SparkSession, df: DataFrame, num_batches: int) -> SharedPath:
    """Stage each ID range from a filtered scan, since a single partitioned write would sort every task's rows."""
    folder = SharedPath(spark, new_scratch_path(spark, "replay"))
    row_id = col(df.columns[0])
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(row_id), F.max(row_id)).first()
    )
    lower_bounds = [
        max_id - (max_id - min_id) * (num_batches - i) // num_batches
        for i in range(num_batches)
    ]
    range_filters = [
        (row_id >= start) & (row_id < end) for start, end in pairwise(lower_bounds)
    ]
    range_filters.append((row_id >= lower_bounds[-1]) | row_id.isNull())

    def write_batch(batch_index: int) -> None:
        if not (batch_df := df.filter(range_filters[batch_index])).isEmpty():
            batch_df.write.parquet(str(folder / "staged" / f"delivery={batch_index}"))

    run_concurrently(spark, *[partial(write_batch, i) for i in range(num_batches)])
    (folder / "landing").make_folder()
    return folder
