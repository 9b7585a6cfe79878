"""storelens: app-store review collection, cleaning and profiling on Spark.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
