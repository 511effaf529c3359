"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` if they compare documents.
Unless documented otherwise, each returns one row per input row with its result columns added.
Result columns overwrite input columns of the same name, and null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
