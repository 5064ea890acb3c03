"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory
of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
