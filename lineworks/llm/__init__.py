"""Preparing text corpora and embeddings for language-model training.

Each module holds one operator on DataFrames; ``queries`` binds them to the
tables ``documents``, ``labels``, ``pages`` and ``embeddings``.  Python code runs
inside Spark tasks on Arrow batches and travels with the job, so executors need
numpy, pandas, pyarrow and, for packing, ``tokenizers``, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
