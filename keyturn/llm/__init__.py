"""Text corpus preparation for language model training: filtering, deduplication, token counting and mixing.

Each operator takes DataFrames and returns a DataFrame. Documents require a string ``text`` column, plus an integer
``doc_id`` column for operators that compare or sample them. Operators that add columns pass all other columns
through, and an added column gets a trailing underscore if its name collides with an input column. ``queries``
applies the operators to entire tables.

No other part of keyturn imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries installed but not keyturn itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
