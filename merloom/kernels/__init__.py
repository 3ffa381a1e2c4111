"""NumPy kernels that run inside Spark tasks, each on a single batch of bounded size.

Spark partitions, shuffles and joins the batches. The kernels are pickled by value with the tasks,
so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
