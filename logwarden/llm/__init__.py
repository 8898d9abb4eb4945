"""Preparation of training text: de-duplication, filtering, extraction, archives, mixing, tokens.

Task code of this subpackage is shipped to the executors by value, so they need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
