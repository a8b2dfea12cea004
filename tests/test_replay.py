"""Tests for splitting a stored table into batches for stream replay."""

import json

import pyarrow.parquet as pq
import pytest

from shelfledger.streaming.replay import _stage_batches
from tests import builders as build
from tests.builders import create_df
from tests.task_log import measure_max_shuffle_read


@pytest.mark.parametrize(
    "deliveries", [{0: [0, 3], 1: [4, 6], 2: [7, 10, None]}, {0: [1], 2: [9]}, {2: [5]}]
)
def test_stages_id_ranges_without_buffering_in_memory(spark, tmp_path, deliveries):
    rows = [
        build.price("a", 1, "01-01", id=row_id)
        for ids in deliveries.values()
        for row_id in ids
    ]
    prices_df = create_df(spark, "prices", rows)
    staged_ids = {}

    def run_staging():
        staging_dir = _stage_batches(spark, prices_df, 3) / "staged"
        staged_ids.update(
            {
                name: pq.read_table(str(staging_dir / name))["id"].to_pylist()
                for name in staging_dir.names()
            }
        )
        return prices_df

    measure_max_shuffle_read(spark, tmp_path, run_staging)
    events = map(json.loads, (tmp_path / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    assert {
        metrics["Peak Execution Memory"]
        for metrics in task_metrics
        if metrics["Output Metrics"]["Records Written"]
    } == {0}
    assert staged_ids == {
        f"delivery={batch_id}": ids for batch_id, ids in deliveries.items()
    }
