"""NumPy and Arrow kernels that run inside tasks, on blocks prepared by Spark.

They are pickled by value into task closures for the executors, and import no other part of the
library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
