"""DNSSEC key-rollover analytics on Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and ``sources``
contains readers and writers. ``plans`` and ``streaming`` compose them into jobs. Each job is called as
``job(spark, data_dir, work_dir=...)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
