"""Call the compliance service from Spark tasks for personnel lookups and record delivery."""

import sys

from pyspark import cloudpickle

# This code runs in Python workers. Pickle it by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
