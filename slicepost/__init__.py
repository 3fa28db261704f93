"""Config-driven report bursting, delivery and auditing on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few helpers that run inside tasks are serialized with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
