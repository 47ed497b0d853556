"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to whole tables. Nothing else in the library imports this
subpackage.

Functions that run on executors travel there with the job, so the package need
not be installed on them; the libraries that it imports must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
