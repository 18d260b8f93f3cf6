"""Prepare a text corpus for training language models: filter, deduplicate, redact and tokenize.

A document table has an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
