"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
