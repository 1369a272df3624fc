"""Geospatial search and ride dispatch on Spark tables and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need only NumPy and Arrow
# and not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
