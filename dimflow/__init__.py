"""A warehouse of yearly tourist arrivals on Spark: validated loads, cascading changes and reports."""

import sys

from pyspark import cloudpickle

from dimflow.errors import ConcurrentCommit, ConstraintViolation
from dimflow.sources.warehouse import Warehouse
from dimflow.store import Change, Store

__all__ = ["Change", "ConcurrentCommit", "ConstraintViolation", "Store", "Warehouse"]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
