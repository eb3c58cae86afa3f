"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames of documents or web pages;
:mod:`staylake.llm.jobs` applies them to the tables of a corpus folder.
Functions that run in tasks travel with them, so executors don't need this
package installed, only the libraries that it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
