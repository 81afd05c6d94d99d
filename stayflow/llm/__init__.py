"""Text operators for preparing language-model training data.

Task-side functions travel to the executors with their code, so the package
need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
