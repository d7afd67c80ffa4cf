"""Preparation of text corpora for language-model training, as Spark jobs.

Functions that run inside tasks travel to the executors with the job, so
only the machine that starts a job needs this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
