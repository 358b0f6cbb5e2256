"""Shelfwise: a two-stage retail recommender and its analytics, built on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
