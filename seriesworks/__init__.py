"""seriesworks: time-series features, model-ready data and prediction evaluation on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, windows, joins and aggregations.  Python runs inside tasks only for
ordered recurrences (per-series scans) and for small dense models, always over
Arrow batches that Spark partitions and shuffles.
"""

import sys

from pyspark import cloudpickle

# Task functions defined in this package are shipped to Python workers by value,
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
