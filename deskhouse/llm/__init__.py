"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns unless documented otherwise. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
