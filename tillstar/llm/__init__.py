"""Prepare text corpora for language-model training: extract, score, deduplicate and mix.

Every operator processes full texts of any length and returns an empty result for empty input.
Extra input columns are safe regardless of their names: they are ignored, passed through, or
overwritten by an output column of the same name. Each operator's docstring describes how it
handles nulls, ties and duplicates.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's helpers with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
