"""Rating analytics, recommender evaluation and serving on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers used in tasks by value, so executors need numpy and pyarrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
