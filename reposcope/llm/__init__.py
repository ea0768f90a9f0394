"""Operators that turn crawled pages and documents into language-model training data.

Every operator takes DataFrames and returns a DataFrame; the query functions
``(spark, root)`` beside them apply an operator to one stored table.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions themselves, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
