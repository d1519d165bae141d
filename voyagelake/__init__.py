"""voyagelake: a Spark-native lake that explains and predicts vessel delays.

Landed AIS positions, voyage schedules, weather observations, port notices and
media metadata are loaded into raw (bronze), typed (silver) and analytical
(gold) tables. Every step is a ``DataFrame -> DataFrame`` function so the same
code serves batch jobs, Structured Streaming micro-batches and tests.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so that steps in
# Python work without installing the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
