"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Local mode falls back to a warehouse subdirectory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelfledger-scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for results that are read more than once."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so Spark has accurate size statistics for join planning.

    Small results are then broadcast and large ones are shuffled. With only an estimate, Spark would shuffle
    the other side of the join, however large, before discovering that the shuffle was unnecessary.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
