"""Operators that turn a raw text corpus into training data for language models.

Nothing else in termwise depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need termwise installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
