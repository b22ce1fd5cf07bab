"""ledgerlake: a Spark-native ELT and analytics library for consumer-goods sales data.

The library loads the sheets of a sales workbook (transactions, products,
distributors, salespersons, monthly targets and a calendar) into raw tables,
cleans them into a star schema, builds a wide sales mart and a distributor
summary, runs data tests, and answers business questions about products,
regions, targets, returns and revenue trends.  Every step is a DataFrame
transformation, so Catalyst plans the joins, aggregations and scans.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (workbook decoding, for example)
# are shipped with the task by value, so executors do not need the package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
