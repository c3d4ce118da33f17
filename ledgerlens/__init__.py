"""Retail transaction analytics on Spark DataFrames.

The library takes a table of invoice lines through cleaning, validation and
profiling, customer segmentation, a product co-purchase graph, arrival-process
statistics, a Markov activity model and daily forecasts. Every operator takes
and returns Spark DataFrames and leaves the physical plan to Catalyst.
"""

import sys

from pyspark import cloudpickle

# Functions that Spark runs in Python workers travel by value, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

