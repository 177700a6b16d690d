"""Load, audit and analyse compulsory disease notifications on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few numpy helpers that run on executors are serialized with each task.
# Executors then need numpy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
