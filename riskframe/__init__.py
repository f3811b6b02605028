"""Credit-risk analytics on Spark: feature assembly, feature screening and one model per missing-value pattern."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so it does not have to be installed on executors. They still need NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
