"""Operators that prepare a text corpus for training language models.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both are nullable and
duplicate rows are allowed; each operator documents how it handles these cases. Other columns never affect the result,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
