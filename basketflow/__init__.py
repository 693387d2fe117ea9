"""basketflow: customer purchase analytics on Spark.

Loads raw invoice lines (cleaning, fingerprinting, deduplication, quality
gates, restatement detection), maintains a daily sales mart, builds
point-in-time customer features and repeat-purchase labels, trains and
registers an MLlib classifier, scores and segments customers, and reports
feature and score drift.  Every operator is a plain ``DataFrame -> DataFrame``
function; the jobs in :mod:`basketflow.plans` own the reads and writes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive the package's pandas functions by value, so executors
# need no installed copy of basketflow (only pandas and pyarrow).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
