"""Symbolic and neural anomaly detection for sensor time series on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``sources``   readers and writers for the recordings, run artefacts and logs;
* ``functions`` column expressions (letters, number parsing, run ids, seeded draws);
* ``operators`` building blocks (numbering, splits, scaling, PAA/SAX words,
  Markov models, nearest-state mapping, metrics, significance tests, neural kernels);
* ``plans``     whole jobs over the recording and run tables;
* ``streaming`` incremental versions of the profile and scoring jobs.
"""

__all__ = ["session"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None

# Ship this package's code with every Python UDF, so executors need no install.
if _cloudpickle is not None:
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
