"""NumPy kernels that run inside Spark tasks, on batches whose size Spark has already bounded."""

import pickle
import sys

from pyspark import cloudpickle

# Serialize the kernels with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BroadcastWrapper:
    """Serializes a broadcast value with its code, as broadcasts use plain pickle. Unpickles to the value itself."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
