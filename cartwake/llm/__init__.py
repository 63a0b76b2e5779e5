"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, ``docs`` is a DataFrame with ``doc_id`` and ``text`` columns, and null
text is treated as empty. Operators that add columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
