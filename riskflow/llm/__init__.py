"""Operators that clean, deduplicate, mix and tokenize document collections for language-model training.

Tables of documents have the columns doc_id (BIGINT) and text; other columns are ignored unless an operator says
otherwise, whatever their names. Functions that run in Python on executors travel with the job, so the executors
need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
