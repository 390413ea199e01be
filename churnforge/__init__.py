"""churnforge: subscriber-retention analytics on Spark.

Turns membership, payment and daily usage tables into one feature row per
subscriber; profiles, cleans, splits, rebalances and encodes that data; and
trains, tunes, evaluates and batch-scores binary churn classifiers. Every step
is a DataFrame operator or a ``pyspark.ml`` stage, so the work runs on the
cluster and only small fitted statistics reach the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
