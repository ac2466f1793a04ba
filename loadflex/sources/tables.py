"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema (never inference) keeps column types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METER_TRAINING_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("ghi_wm2", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
    T.StructField("dr_flag", T.IntegerType()),
    T.StructField("dr_capacity_kw", T.DoubleType()),
    T.StructField("version", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

METER_SCORING_SCHEMA = T.StructType(
    [f for f in METER_TRAINING_SCHEMA.fields if f.name not in ("dr_flag", "dr_capacity_kw")])

RUN_CONFIGS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("sites", T.ArrayType(T.StringType())),
    T.StructField("tasks", T.ArrayType(T.StringType())),
    T.StructField("sampler", T.StringType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("use_advanced_weights", T.BooleanType()),
    T.StructField("use_ensemble", T.BooleanType()),
    T.StructField("use_cascade", T.BooleanType()),
    T.StructField("feature_selection", T.BooleanType()),
    T.StructField("validation_size", T.DoubleType()),
    T.StructField("data_version", T.StringType()),
    T.StructField("max_rounds", T.IntegerType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("pred_flag", T.IntegerType()),
    T.StructField("pred_capacity_kw", T.DoubleType()),
    T.StructField("p_neg", T.DoubleType()),
    T.StructField("p_zero", T.DoubleType()),
    T.StructField("p_pos", T.DoubleType()),
    T.StructField("p_event", T.DoubleType()),
    T.StructField("p_positive", T.DoubleType()),
    T.StructField("predicted_at", T.TimestampNTZType()),
])

RESULT_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "meter_training": METER_TRAINING_SCHEMA,
    "meter_scoring": METER_SCORING_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "result_docs": RESULT_DOCS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
