"""Fund and fund-of-funds analytics on Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and the warehouse, ``plans`` the batch jobs and reports, and ``streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
