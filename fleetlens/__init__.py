"""fleetlens: vehicle GPS telemetry analytics on Spark.

Raw position messages are decoded and validated, each ping is paired with the
same vehicle's ping one second earlier, and distance and speed are derived from
every pair. From the enriched pings the library keeps fleet metrics: total
distance, all-time and trailing average speed, the fastest vehicle per time
bucket, last known positions and the number of vehicles near named places.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on batch tables and on Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (pandas scans, per-vehicle stream state)
# are shipped by value, so executors need no copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
