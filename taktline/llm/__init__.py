"""Operators that prepare a text corpus for training language models; see the README in this folder.

They take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
* documents are processed in full, without truncation;
* the output is the input plus new columns, which overwrite input columns of the same name;
* duplicate rows are preserved, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
