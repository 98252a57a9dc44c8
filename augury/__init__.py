"""augury: predictive analytics on Spark DataFrames.

Sample and prepare labelled tables, train classifiers and regressors (one model,
one per group, per batch or incrementally), evaluate them (hold-out,
cross-validation, a separate test table, test-then-train), score batch and
streaming DataFrames with saved models, forecast many series at once, and mine
clusters and association rules.  Every operator takes and returns DataFrames;
the heavy lifting is Spark SQL expressions, aggregations, windows and
``pyspark.ml``.
"""

__version__ = "0.1.0"
