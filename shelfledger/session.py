"""SparkSession builders for the CLI and local mode.

These settings do not affect results: dates are computed in UTC regardless of the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The default encoding has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Local files are cheap to open and list, so split small files and list directories without a Spark job.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def get_submit_session(app_name: str = "shelfledger") -> SparkSession:
    """Return a session whose master, resources and checkpoint directory are set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_local_session(
    cores: int = 8, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    settings = {
        **SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(overrides or {}),
    }
    builder = SparkSession.builder.appName("shelfledger").master(f"local[{cores}]")
    return builder.config(map=settings).getOrCreate()
