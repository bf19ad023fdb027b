"""The NumPy routines of the corpus operators, which run inside tasks on slabs of text."""

import sys

from pyspark import cloudpickle

# The routines travel with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
