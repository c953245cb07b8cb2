"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, document operators read ``doc_id`` and ``text``, treat null text as
empty, drop rows with a null ``doc_id``, and return no rows for empty input. Extra columns have no
effect on them, regardless of name. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
