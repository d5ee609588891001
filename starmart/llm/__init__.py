"""Operators that turn web pages and raw text into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value with each job, so
executors need numpy, pandas, pyarrow, tokenizers and zstandard installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
