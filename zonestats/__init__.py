"""zonestats: zip-level food price versus income analysis on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
schemas, sinks), ``operators`` (DataFrame transformations), ``plans`` (the
study pipeline and its jobs) and ``streaming`` (jobs over arriving records).
"""
