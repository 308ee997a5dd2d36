"""Telemetry ETL, anomaly detection, root cause analysis and alerting as PySpark jobs."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
