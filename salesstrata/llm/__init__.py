"""Preparation of text corpora for language-model training: one module per operator.

Functions that run inside tasks travel with their job, so executors need numpy, pyarrow and the
tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
