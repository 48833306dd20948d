"""Spark-based product reports and anomaly alerts for an app with a news feed and a messenger."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
