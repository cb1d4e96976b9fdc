"""Preparing text corpora for language-model training, on Spark DataFrames.

Each module holds one operator; ``queries`` applies them to the tables
``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
