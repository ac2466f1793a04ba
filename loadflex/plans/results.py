"""Queries over stored metric documents, run configurations and prediction exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.operators import metrics as mt
from loadflex.operators import reports
from loadflex.operators.runs import validate_run_configs as validate_configs
from loadflex.plans.evaluation import SCORED_CTE, scored
from loadflex.sources import predictions as pred_files
from loadflex.sources import results
from loadflex.sources.tables import read_table


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.parsed_metrics(read_table(spark, tables_dir, "result_docs"))


def parse_result_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse metric documents into the long metrics table, written by task and scope.

    Unparseable documents go to a quarantine folder next to the metrics.
    """
    return results.ingest_result_docs(spark, read_table(spark, tables_dir, "result_docs"))


def cross_site_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation metrics of site-specific runs per site and model."""
    return reports.cross_site_comparison(_metrics(spark, tables_dir), read_table(spark, tables_dir, "run_configs"))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked per run, scope and task by their reported validation score."""
    return reports.model_leaderboard(_metrics(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported validation metric of every model of a run, missing ones 0."""
    return reports.summary_report(_metrics(spark, tables_dir))


def metrics_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported validation scores against scores recomputed from stored predictions."""
    rows = scored(spark, tables_dir)
    cls = mt.long_metrics(mt.classification_metrics(mt.confusion_counts(rows)).select(
        "run_id", "model", "f1_score_macro", "accuracy"), ["run_id", "model"], "classification")
    reg = mt.long_metrics(mt.regression_metrics(rows).select("run_id", "model", "mae", "rmse"),
                          ["run_id", "model"], "regression")
    recomputed = cls.unionByName(reg).drop("task")
    return reports.metrics_reconciliation(_metrics(spark, tables_dir), recomputed)


def export_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest predictions written as CSV per run and model, read back."""
    return pred_files.export_predictions(spark, read_table(spark, tables_dir, "predictions"))


def validate_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's de-duplicated tasks, validity and resolved options."""
    return validate_configs(read_table(spark, tables_dir, "run_configs"))


# --- reference SQL (DuckDB dialect) over the raw tables ---------------------------------------

PARSED_METRICS_CTE = """
WITH docs AS (SELECT *, regexp_replace(body, '\\bNaN\\b', 'null', 'g') AS b FROM result_docs),
ok AS (SELECT * FROM docs WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
latest_docs AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, scope, task ORDER BY written_at DESC, doc_id DESC) AS rn FROM ok)
  WHERE rn = 1),
mk AS (SELECT run_id, scope, task, k, json_extract(b, '$."' || k || '"') AS mv FROM latest_docs, unnest(json_keys(b)) AS t(k)),
sp AS (SELECT run_id, scope, task, k, s, json_extract(mv, '$."' || s || '"') AS sv FROM mk, unnest(json_keys(mv)) AS t(s)),
mt AS (SELECT run_id, scope, task,
              CASE WHEN suffix(k, '_' || task) THEN k[1:length(k) - length(task) - 1] ELSE k END AS model,
              s AS split, m AS metric, json_extract(sv, '$."' || m || '"') AS v
       FROM sp, unnest(json_keys(sv)) AS t(m)),
cmi AS (SELECT * FROM (VALUES (0, 0, 'cm_-1_-1'), (0, 1, 'cm_-1_0'), (0, 2, 'cm_-1_1'), (1, 0, 'cm_0_-1'),
                              (1, 1, 'cm_0_0'), (1, 2, 'cm_0_1'), (2, 0, 'cm_1_-1'), (2, 1, 'cm_1_0'),
                              (2, 2, 'cm_1_1')) t(i, j, name)),
metrics AS (
  SELECT run_id, scope, task, model, split, metric, CAST(v AS DOUBLE) AS value FROM mt
  WHERE metric <> 'confusion_matrix' AND json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
  UNION ALL
  SELECT run_id, scope, task, model, split, cmi.name,
         CAST(json_extract(v, '$[' || cmi.i || '][' || cmi.j || ']') AS DOUBLE)
  FROM mt, cmi WHERE metric = 'confusion_matrix' AND json_type(v) = 'ARRAY')
"""

PARSE_RESULT_DOCS_SQL = PARSED_METRICS_CTE + " SELECT * FROM metrics"

CROSS_SITE_COMPARISON_SQL = PARSED_METRICS_CTE + """
SELECT run_id, scope, model,
       max(value * 100) FILTER (WHERE task = 'classification' AND metric = 'accuracy') AS accuracy_pct,
       max(value * 100) FILTER (WHERE task = 'classification' AND metric = 'f1_score_macro') AS f1_macro_pct,
       max(value * 100) FILTER (WHERE task = 'classification' AND metric = 'geometric_mean_score') AS gmean_pct,
       max(value) FILTER (WHERE task = 'regression' AND metric = 'mae') AS mae,
       max(value) FILTER (WHERE task = 'regression' AND metric = 'rmse') AS rmse
FROM metrics WHERE split = 'validation' AND run_id IN (SELECT run_id FROM run_configs WHERE mode = 'site-specific')
GROUP BY run_id, scope, model"""

MODEL_LEADERBOARD_SQL = PARSED_METRICS_CTE + """,
pm AS (SELECT run_id, scope, task, model,
              max(value) FILTER (WHERE (task = 'classification' AND metric = 'f1_score_macro')
                                    OR (task = 'regression' AND metric = 'mae')) AS score,
              max(value) FILTER (WHERE (task = 'classification' AND metric = 'geometric_mean_score')
                                    OR (task = 'regression' AND metric = 'rmse')) AS secondary
       FROM metrics WHERE split = 'validation' GROUP BY ALL)
SELECT run_id, scope, task,
       CAST(row_number() OVER (PARTITION BY run_id, scope, task
                               ORDER BY CASE WHEN task = 'regression' THEN score ELSE -score END, model) AS INT) AS rank,
       model, score, secondary
FROM pm WHERE score IS NOT NULL"""

SUMMARY_REPORT_SQL = PARSED_METRICS_CTE + """,
v AS (SELECT * FROM metrics WHERE split = 'validation'),
ms AS (SELECT DISTINCT run_id, scope, task, model FROM v),
ks AS (SELECT DISTINCT run_id, scope, task, metric FROM v)
SELECT ms.run_id, ms.scope, ms.task, ms.model, ks.metric, coalesce(max(v.value), 0.0) AS value
FROM ms JOIN ks USING (run_id, scope, task)
LEFT JOIN v ON v.run_id = ms.run_id AND v.scope = ms.scope AND v.task = ms.task AND v.model = ms.model
           AND v.metric = ks.metric
GROUP BY ALL"""

METRICS_RECONCILIATION_SQL = SCORED_CTE.replace("WITH ", "WITH ", 1) + "," + PARSED_METRICS_CTE.replace(
    "\nWITH ", "\n", 1) + """,
acc AS (SELECT run_id, model, sum(tp) / max(total) AS accuracy, sum(f1) / 3 AS f1m FROM pf GROUP BY ALL),
re AS (SELECT run_id, model, 'accuracy' AS metric, accuracy AS value FROM acc UNION ALL
       SELECT run_id, model, 'f1_score_macro', f1m FROM acc UNION ALL
       SELECT run_id, model, 'mae', mae FROM rm UNION ALL
       SELECT run_id, model, 'rmse', rmse FROM rm),
rp AS (SELECT run_id, model, metric, value FROM metrics WHERE split = 'validation' AND (
         (task = 'classification' AND metric IN ('f1_score_macro', 'accuracy'))
         OR (task = 'regression' AND metric IN ('mae', 'rmse'))))
SELECT rp.run_id, rp.model, rp.metric, rp.value AS reported, re.value AS recomputed, rp.value - re.value AS diff
FROM rp JOIN re USING (run_id, model, metric)"""

EXPORT_PREDICTIONS_SQL = """
SELECT run_id, model, meter_id, trim(site) AS Site, ts AS Timestamp_Local, pred_flag AS Demand_Response_Flag,
       pred_capacity_kw AS Demand_Response_Capacity_kW
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model, meter_id, ts
                                   ORDER BY predicted_at DESC, prediction_id DESC) AS rn FROM predictions)
WHERE rn = 1"""

VALIDATE_RUN_CONFIGS_SQL = """
SELECT run_id, list_filter(tasks, lambda x, i: list_position(tasks, x) = i) AS tasks_clean,
       NOT (len(tasks) = 0 OR len(list_filter(tasks, lambda x: x NOT IN ('classification', 'regression'))) > 0
            OR sampler NOT IN ('none', 'smote', 'adasyn', 'smote_enn', 'borderline_smote', 'svm_smote',
                               'kmeans_smote', 'smote_tomek')) AS valid,
       CASE WHEN len(tasks) = 0 THEN 'empty_tasks'
            WHEN len(list_filter(tasks, lambda x: x NOT IN ('classification', 'regression'))) > 0 THEN 'unknown_task'
            WHEN sampler NOT IN ('none', 'smote', 'adasyn', 'smote_enn', 'borderline_smote', 'svm_smote',
                                 'kmeans_smote', 'smote_tomek') THEN 'unknown_sampler' END AS reason,
       coalesce(use_advanced_weights, true) AS use_advanced_weights, coalesce(use_ensemble, true) AS use_ensemble,
       coalesce(use_cascade, true) AS use_cascade, coalesce(feature_selection, true) AS feature_selection
FROM run_configs"""
