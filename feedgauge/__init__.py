"""Product analytics for a feed-and-messenger app, as Spark jobs over its two event logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task and executors don't need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
