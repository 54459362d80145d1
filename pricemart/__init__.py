"""A food-price warehouse and order-event toolkit on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` connects to storage and services, ``plans`` and ``streaming`` define
the batch and streaming jobs, and ``queries`` runs any of them on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
