"""Rating pipelines and title recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python functions used in tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
