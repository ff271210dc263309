"""Python helpers that run on executors.

They are pickled by value with the tasks that call them, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
