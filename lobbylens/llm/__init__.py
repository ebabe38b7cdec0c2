"""Operators that prepare a text corpus for training language models.

They take DataFrames with fixed column names, mostly ``doc_id`` and ``text``, and each documents how
it handles null, empty and duplicate input. A document is always processed whole, so task memory is
bounded by a batch of about 1 MB or by the longest document, whichever is larger.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
