"""orchard: batch machine learning and graph analytics on Spark DataFrames.

Operators take DataFrames and column names and return DataFrames or fitted
``pyspark.ml`` models.  Whole jobs (ingest, featurise, fit, evaluate) live in
``orchard.plans`` and take the folder that holds the input tables.
"""

__version__ = "0.1.0"
