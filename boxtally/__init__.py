"""Spark jobs for a fantasy box-office draft and a basketball data lake."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so the package only has to be
# installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
