"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or
conversations; ``queries`` applies them to the tables of a folder. Functions
that run on executors travel with the job (pickled by value), so workers need
only the third-party packages, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
