"""Word frequencies of news text, computed with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so Python tasks run without wordtide installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
