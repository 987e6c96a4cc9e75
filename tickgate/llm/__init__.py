"""Operators for preparing language-model training corpora.

Each module holds one operator over a table of texts. Functions that run
inside Python workers are shipped by value, so executors need not have the
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
