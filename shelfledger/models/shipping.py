"""Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so its functions are serialized with each task instead of imported on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# A module pickled by value includes its imports, such as this function, so register this module too.
register_pickle_by_value(__name__)
