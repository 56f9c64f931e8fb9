"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns pass through unchanged, unless they share a name with an output column, in which case they
are overwritten. Empty input returns an empty result with the usual schema. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
