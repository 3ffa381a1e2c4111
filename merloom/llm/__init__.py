"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator reads the ``doc_id`` and ``text`` columns, ignores all
other columns regardless of name, and returns one row per input row. Null text is treated as an
empty string, text is never truncated, and empty input produces an empty result.

Functions that run inside tasks are pickled by value, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
