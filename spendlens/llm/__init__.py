"""Preparing a text corpus for language-model training: filtering, deduplication, decontamination,
token counts, archives, chat formatting and source mixing, all as DataFrame jobs.

Nothing else in the package imports this subpackage. Its task code travels with the tasks, so
executors need numpy, pandas and the named third-party libraries, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
