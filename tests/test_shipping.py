"""Task functions must deserialize on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from shelfledger.models import forecast, reactions, regular_prices
from shelfledger.sources import catalog_files, csv_ranges


def test_task_functions_deserialize_without_importing_package(tmp_path):
    model_functions = [
        forecast._compute_moments,
        reactions._estimate_brand,
        regular_prices._fit_price_levels,
    ]
    payload = cloudpickle.dumps(
        [*model_functions, catalog_files._open_range_files, csv_ranges.read_range]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'shelfledger' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
