"""Shipping of Python task code to the executors.

Functions that run inside tasks (mapInPandas / applyInPandas bodies) are
pickled by value, so executors need numpy and pandas but not this package.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
