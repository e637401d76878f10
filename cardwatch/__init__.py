"""cardwatch: payment-risk analytics on Apache Spark.

Operators take DataFrames and return DataFrames. Column names, thresholds
and time spans are arguments; whatever is learned from data (vocabularies,
bins, graphs, models) has separate fit and apply steps.
"""

__version__ = "0.1.0"
