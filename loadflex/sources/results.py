"""Metric documents: parse JSON bodies into a long metrics table, write and read it back.

A document body maps ``<model>_<task>`` to splits to metrics.  Bodies are parsed with a
declared map schema (no inference pass), and ``NaN`` tokens are accepted.  A body that
does not parse becomes a quarantined document; of several parseable documents for the
same (run, scope, task) the latest write wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadflex.session import new_output_dir

DOC_KEY = ["run_id", "scope", "task"]
BODY_SCHEMA = T.MapType(T.StringType(), T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))
MATRIX_SCHEMA = T.ArrayType(T.ArrayType(T.DoubleType()))
CLASS_LABELS = (-1, 0, 1)
METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("task", T.StringType()), T.StructField("scope", T.StringType()),
])
METRIC_COLUMNS = ["run_id", "scope", "task", "model", "split", "metric", "value"]


def with_parsed_body(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_body", F.from_json("body", BODY_SCHEMA, {"allowNonNumericNumbers": "true"}))


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Per (run_id, scope, task): the parseable document written last (ties: larger doc_id)."""
    ok = parsed.where(F.col("_body").isNotNull())
    best = F.max_by(F.struct("doc_id", "written_at", "_body"), F.struct("written_at", "doc_id"))
    return ok.groupBy(*DOC_KEY).agg(best.alias("_d")).select(*DOC_KEY, "_d.doc_id", "_d.written_at", "_d._body")


def unparsed_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_body").isNull()).drop("_body")


def _number(raw: F.Column) -> F.Column:
    """A JSON scalar as double; NaN (quoted or bare) and JSON null give NULL."""
    text = F.regexp_replace(raw, '"', "")
    value = text.try_cast("double")
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def metrics_table(latest: DataFrame) -> DataFrame:
    """Long metrics: one row per model, split and numeric metric; a confusion matrix gives
    nine ``cm_<actual>_<predicted>`` rows."""
    models = latest.select(*DOC_KEY, F.explode("_body").alias("_key", "_splits"))
    suffix = F.concat(F.lit("_"), F.col("task"))
    model = F.when(F.col("_key").endswith(suffix),
                   F.expr("substring(_key, 1, length(_key) - length(task) - 1)")).otherwise(F.col("_key"))
    splits = models.select(*DOC_KEY, model.alias("model"), F.explode("_splits").alias("split", "_metrics"))
    cells = splits.select(*DOC_KEY, "model", "split", F.explode("_metrics").alias("metric", "_raw"))
    matrix = F.from_json(F.col("_raw"), MATRIX_SCHEMA)
    cm_cells = F.array(*[F.struct(F.lit(f"cm_{a}_{p}").alias("metric"), matrix[i][j].alias("value"))
                         for i, a in enumerate(CLASS_LABELS) for j, p in enumerate(CLASS_LABELS)])
    is_cm = F.col("metric") == "confusion_matrix"
    scalar = F.array(F.struct(F.col("metric"), _number(F.col("_raw")).alias("value")))
    numeric = F.col("_raw").isNull() | F.lower(F.regexp_replace("_raw", '"', "")).isin("nan") \
        | F.regexp_replace("_raw", '"', "").try_cast("double").isNotNull()
    rows = cells.where(is_cm | numeric).select(
        *DOC_KEY, "model", "split", F.explode(F.when(is_cm, cm_cells).otherwise(scalar)).alias("_m"))
    return rows.select(*DOC_KEY, "model", "split", "_m.metric",
                       F.when(F.isnan("_m.value"), F.lit(None).cast("double")).otherwise(F.col("_m.value"))
                        .alias("value"))


def parsed_metrics(docs: DataFrame) -> DataFrame:
    """Long metrics of the latest parseable document of each run, scope and task (lazy)."""
    return metrics_table(latest_documents(with_parsed_body(docs))).select(*METRIC_COLUMNS)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write the long metrics table partitioned by task and scope."""
    metrics.write.mode("errorifexists").partitionBy("task", "scope").parquet(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read metrics written by :func:`write_metrics`, partition columns typed as strings."""
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select(*METRIC_COLUMNS)


def ingest_result_docs(spark: SparkSession, docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Quarantine unparseable documents, write the metrics table, and return it read back."""
    out_dir = out_dir or new_output_dir(spark, "result_docs")
    parsed = with_parsed_body(docs)
    unparsed_documents(parsed).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    write_metrics(metrics_table(latest_documents(parsed)).select(*METRIC_COLUMNS), f"{out_dir}/metrics")
    return read_metrics(spark, f"{out_dir}/metrics")
