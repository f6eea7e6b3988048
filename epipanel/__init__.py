"""Ingest, validate, clean, describe and model health-indicator panel data on Spark."""

import sys

from pyspark import cloudpickle

from epipanel.spec import DIABETES_OBESITY, Feed, PanelSpec

__all__ = ["DIABETES_OBESITY", "Feed", "PanelSpec"]

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
