"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: quality scoring, disclosure
control, near-duplicate detection, chat formatting, compression rules, token
count rollups, repeated-passage removal, vector search, packing, source
mixing, conversation repair, whitening and toxicity scoring.  ``jobs`` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the jobs that use
# them, so it only has to be installed where the application starts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
