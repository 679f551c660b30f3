"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Each module
contains one operator or shared helpers; ``queries`` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
