"""Operators for preparing text corpora: packing, similarity joins, repeat
removal, license recognition, vector search, decontamination, chat formatting,
toxicity and quality scoring, and removal of personal data.

Tasks exchange Arrow batches with numpy code in this package. That code is
shipped to the Python workers by value, so workers need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
