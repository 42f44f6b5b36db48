"""Preparation of text corpora for language-model training.

Each module holds one operator: functions from DataFrames to a DataFrame that
run on their own, and ``jobs`` applies them to the tables of a data folder.
The code that runs inside tasks travels with each job, so the package need not
be installed on the executors.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
