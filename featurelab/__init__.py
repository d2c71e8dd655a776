"""featurelab: turn related credit tables into model-ready features and find the features that matter.

The library is a set of ``DataFrame -> DataFrame`` operators built on Spark SQL and Spark ML:

* ``featurelab.sources``   - read the credit tables, CSV folders and the selection log.
* ``featurelab.functions`` - column expressions (flags, seeded hashing, column roles).
* ``featurelab.operators`` - profiling, category codes, latest-row selection, collapsing,
  imputation, rebalancing, splitting, classifiers, metrics and feature-subset searches.
* ``featurelab.plans``     - the credit recipe and one job per report or feature table.
* ``featurelab.streaming`` - incremental versions of the per-loan jobs over arriving rows.
* ``featurelab.cli``       - the stages from the command line (import, features, sampling,
  selection).

The caller owns the ``SparkSession``; nothing runs at import time.
"""

__version__ = "0.1.0"
