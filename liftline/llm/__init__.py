"""Corpus preparation for language-model training: clean, filter, deduplicate, mix, tokenize.

Document operators read ``text`` and, where documented, ``doc_id``, ``lang`` and ``source``.
Operators named ``with_...`` preserve all input rows and columns. An input column with the same name
as an output column is overwritten; no other names can collide. Empty input gives empty output.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
