"""Text corpus preparation for language-model training: scoring, filtering, cleaning, archiving and tokenising."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
