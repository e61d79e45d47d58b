"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them.

Executor-side code is pickled by value, so executors need NumPy, pandas, PyArrow and xxhash but do not need
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
