"""An electricity-market warehouse on Apache Spark: ingestion, models, quality checks, reports."""

import sys

from pyspark import cloudpickle

# Pickle the package's few UDFs by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
