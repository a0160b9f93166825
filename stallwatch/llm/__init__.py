"""Operators that turn a raw corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite any with the same name;
operators that filter or repeat rows preserve the input columns. Nothing else in the library depends on this
package. Its array routines are pickled by value and shipped with the tasks, so executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
