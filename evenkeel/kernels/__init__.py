"""NumPy kernels that run inside tasks on bounded-size blocks prepared by Spark.

These modules are pickled by value into the task closures, so the package does not need to be
installed on the executors. They import nothing from the rest of the package.
"""

from pyspark import cloudpickle

from evenkeel.kernels import (
    arrow,
    fitting,
    garch,
    hindsight,
    history,
    newton,
    series_files,
    strategy,
)

for _module in (
    arrow,
    fitting,
    garch,
    hindsight,
    history,
    newton,
    series_files,
    strategy,
):
    cloudpickle.register_pickle_by_value(_module)
