"""Spark jobs that turn contact-centre activities into summarized customer feedback."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side helpers by value so they are serialized with their tasks and the
# package does not have to be installed across the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
