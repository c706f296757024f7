"""Accounts-receivable ingestion, customer ratings and ledger analytics on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
