"""Operators that prepare a text corpus for training a language model.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Most return every input
row with additional columns. An output column overwrites any input column of the same name, and all
other columns pass through unchanged. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
