"""Incremental loading and analysis of mmCIF structure files on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python worker helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
