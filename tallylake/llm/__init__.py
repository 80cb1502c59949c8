"""Prepare text corpora for language model training.

Most operators take a documents DataFrame with an integer `doc_id` and a `text` column. Unless
documented otherwise, null text is treated as empty, words are delimited by ASCII whitespace, and
output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
