"""Retail analytics on Spark: warehouse loads, KPIs, segments, catalog harmonisation and inventory."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with them and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
