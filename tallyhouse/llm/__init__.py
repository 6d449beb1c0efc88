"""Text preprocessing for language-model training: cleaning, deduplication, counting and mixing.

Each operator takes a DataFrame and returns all its rows and columns with result columns added. A
result column overwrites an input column of the same name; other columns are unchanged. Nothing
else in the library depends on this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
