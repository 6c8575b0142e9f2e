"""Price-feed analytics on Spark: quotes, signals, paper ledgers and feed quality."""

import sys

from pyspark import cloudpickle

# Pickle the package's few Python functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
