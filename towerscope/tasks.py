"""Shipping Python task code to executors.

Functions run inside Spark tasks (``applyInPandas``, ``mapInPandas``) are
serialised with cloudpickle.  Registering their module for pickling by value
sends the code itself, so executors need only pyspark, pandas and numpy,
not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
