"""Distribution of the library's Python functions to executors."""

from pyspark import cloudpickle

import emberlog


def ship_library() -> None:
    """Pickle library code by value with the tasks that use it, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(emberlog)
