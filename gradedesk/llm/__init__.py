"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers along with task functions, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
