"""Preparation of text corpora for language-model training, on Spark.

Operators take and return DataFrames with at least ``doc_id`` and ``text``:
quality and toxicity scoring, exact and near de-duplication, repeated
passages, benchmark decontamination, license scans, token-length reports,
source mixing, sharding, ranked search and language identification.  Vectors
are compressed from a table of their own.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
