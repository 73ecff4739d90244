"""Preparing text corpora for language-model training: secret scans, packing,
near and exact deduplication, quality selection, token counts, chat
formatting, BPE encoding and web archives.

Each module holds one operator that takes DataFrames and parameters;
``queries`` applies them to whole tables of a folder.  Functions of this
package travel to the executors by value, so these need the third-party
libraries but no copy of the package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
