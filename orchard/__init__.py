"""orchard: batch machine learning and recommendation on Spark DataFrames.

Some operators run Python functions inside Spark tasks (Arrow-batch gradient steps,
network training, per-user scoring). Their code is shipped to executors by value, so the
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
