"""Corpus preparation for language model training: filtering, deduplication, redaction, mixing and tokenization.

Operators take a DataFrame with a `text` column, plus `doc_id` where documents must be identified.
Null text is treated as empty. Added columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
