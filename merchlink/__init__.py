"""merchlink: Spark DataFrame jobs that clean, standardize, link and deduplicate
business name-and-address records.

Every job is a ``DataFrame -> DataFrame`` function (``operators``), built from
column expressions (``functions``), fed by readers and writers (``sources``) and
composed into runnable jobs over a folder of tables (``plans``).
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
