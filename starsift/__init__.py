"""Sentiment scoring, monitoring and model evaluation for product reviews, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few helpers that run in Python workers, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
