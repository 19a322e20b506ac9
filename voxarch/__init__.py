"""Spark jobs for dental imaging archives: image files, cone-beam CT volumes and jaw scans."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
