"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over DataFrames plus a thin runner that applies it to a
folder of tables: extraction, fingerprints, quality, personal data, packing, near
duplicates, url filtering, repeated passages, embedding links and source mixing.
"""

import sys

from pyspark import cloudpickle

# Python code that runs in tasks travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
