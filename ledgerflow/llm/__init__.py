"""Operators that prepare text for language-model training.

Functions that run inside tasks travel with the job, so executors need the
packages they use (numpy, pandas, pyahocorasick, tokenizers, xxhash) but not
this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
