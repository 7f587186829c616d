"""Clean, summarise and model road-accident records with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run on executors are serialised with their tasks,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
