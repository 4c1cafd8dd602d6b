"""Reusable DataFrame operators.

* ``relational`` - cogroup, rows at the minimum, first n per group, keep latest per key
* ``classification`` - hash split, labelled ``pyspark.ml`` classifiers, accuracy and class metrics
* ``clustering`` - Lloyd's k-means (dense and sparse), MLlib k-means, centre models
* ``recommendation`` - ridge half-steps, co-partitioned ALS loop, prediction, blocked top-n
"""
