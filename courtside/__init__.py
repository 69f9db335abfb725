"""Basketball game analytics on Spark: from stored game pages to logs, box scores and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
