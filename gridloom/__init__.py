"""Weather-driven electricity analytics for multiple power grids, built on Spark.

``functions``  column expressions: calendar features, power curves, emission factors, merit order
``operators``  DataFrame transformations: validation, cleaning, features, metrics, dispatch
``models``     per-series forecasting models, recursive forecasts and model explanations
``sources``    I/O for input tables, incoming CSV files and the output directory
``plans``      batch jobs that compute a result from a directory of input tables
``streaming``  streaming jobs that update tables from live feeds
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used inside tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
