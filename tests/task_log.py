"""Helpers for measuring task skew across a whole job using the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.skew import MIN_HOT_ROWS_SETTING

# Disable Spark's own skew mitigation so only the code under test can distribute a hot key across tasks.
SKEW_TEST_CONF = {
    MIN_HOT_ROWS_SETTING: 0,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.enabled": False,
}


def measure_max_shuffle_read(
    spark: SparkSession, log_dir: Path, job: Callable[[], DataFrame]
) -> int:
    """Return the maximum shuffle records read by any task while building and executing the job's DataFrame."""
    spark_context, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        job().write.format("noop").mode("append").save()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events") as event_log:
        task_end_events = [
            json.loads(line)
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    return max(
        event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for event in task_end_events
    )
