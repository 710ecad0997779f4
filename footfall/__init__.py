"""Footfall: batch and streaming analytics over location check-ins, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
