"""Clean, deduplicate, search and pack text corpora for language-model training.

Operators take DataFrames and read only their documented columns, so extra input columns never cause
name collisions. `queries` runs each operator on a data directory. The rest of tagcrate does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with task closures so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
