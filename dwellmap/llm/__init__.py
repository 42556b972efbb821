"""Text corpus preparation for language model training: scanning, filtering, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that add
columns preserve all rows and all other columns, and overwrite existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
