"""A medallion data lake for machine sensor readings, built on PySpark."""

import sys

from pyspark import cloudpickle

from thermocline.session import build_session
from thermocline.sources.lake import Lake

__all__ = ["Lake", "build_session"]

# Pickle the few NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
