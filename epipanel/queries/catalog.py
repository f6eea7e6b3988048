"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipanel.queries import (
    cleaning,
    exploration,
    features,
    indicators,
    inference,
    ingestion,
    modelling,
    revisions,
    runs,
    streams,
    validation,
)

_MODULES = (
    *(ingestion, validation, cleaning, features, exploration, indicators),
    *(revisions, modelling, inference, runs, streams),
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
