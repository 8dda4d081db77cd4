"""A Spark data warehouse that builds fact tables, audits and forecasts from a marketplace seller's raw reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
