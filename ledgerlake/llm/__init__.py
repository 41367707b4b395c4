"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` provides a convenience wrapper for
each operator, and ``README.md`` in this folder describes and compares them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
