"""loadflex: demand-response analytics for building meter series on Apache Spark.

The package turns raw 15-minute meter readings into curated series, model-ready
features, profiles, sample weights, resampled training sets, boosted-tree models and
evaluation tables.  Every operator is a DataFrame transform or a ``pyspark.ml``
estimator, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``   – readers and writers: raw tables, curation, prediction and metric files.
* ``functions`` – column expressions (calendar parts, encodings, flags, version tags).
* ``operators`` – DataFrame operators: series windows, fills, splits, profiles,
  weights, resampling, metrics, ensembles and models.
* ``plans``     – end-to-end jobs and the named queries built from the operators.
* ``streaming`` – Structured Streaming jobs that keep curated tables current.
"""

__version__ = "0.1.0"
