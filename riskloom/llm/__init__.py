"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, `documents` is a DataFrame with an integer `doc_id` and a string `text`. Null text is
treated as empty, words are delimited by ASCII whitespace, and all other columns are ignored, regardless of their
names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
