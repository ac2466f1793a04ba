"""Queries on whole demand-response events, and on how far readings to score have drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadflex.operators import events, ranks
from loadflex.plans.evaluation import SCORED_CTE, scored
from loadflex.sources.meter import CURATED_TRAINING_SQL, INGEST_METER_SCORING_SQL, curated_scoring, curated_training


def dr_event_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its span, reported energy and energy shifted against the meter's usual load."""
    return events.event_ledger(curated_training(spark, tables_dir))


def event_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and model: whole events caught, how late, and false alarms."""
    return events.event_detection(scored(spark, tables_dir))


def event_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and model: the probability cut-off that catches events best, and how well events are ranked."""
    return events.event_threshold(scored(spark, tables_dir))


def scoring_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and measure: how far readings to score lie from the training readings."""
    return ranks.distribution_drift(curated_training(spark, tables_dir), curated_scoring(spark, tables_dir))


# --- reference SQL (DuckDB dialect) over the raw tables ---------------------------------------

DR_EVENT_LEDGER_SQL = "WITH " + CURATED_TRAINING_SQL + """,
c AS (SELECT * REPLACE (CASE WHEN isinf(power_kw) THEN NULL ELSE power_kw END AS power_kw) FROM curated),
p AS (SELECT *, coalesce(lag(ts) OVER w = ts - INTERVAL 15 MINUTE AND lag(dr_flag) OVER w = dr_flag, false) AS goes_on
      FROM c WINDOW w AS (PARTITION BY meter_id ORDER BY ts)),
e AS (SELECT * FROM (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY meter_id ORDER BY ts) AS run FROM p)
      WHERE dr_flag <> 0),
b AS (SELECT e.meter_id, e.ts, avg(u.power_kw) AS baseline
      FROM (SELECT meter_id, ts, unnest(range(1, 11)) AS d FROM e) e
      JOIN c u ON u.meter_id = e.meter_id AND u.ts = e.ts - to_days(CAST(e.d AS INT)) AND u.dr_flag = 0 GROUP BY ALL)
SELECT meter_id, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, arg_min(site, ts) AS site,
       CAST(min(dr_flag) AS INT) AS direction, count(*) AS n_intervals, sum(dr_capacity_kw) / 4 AS reported_kwh,
       CASE WHEN max(dr_capacity_kw) >= -min(dr_capacity_kw) THEN max(dr_capacity_kw) ELSE min(dr_capacity_kw) END AS peak_capacity_kw,
       count(baseline - power_kw) AS n_measured, sum(baseline - power_kw) / 4 AS measured_kwh
FROM e LEFT JOIN b USING (meter_id, ts) GROUP BY meter_id, run"""

EVENT_DETECTION_SQL = SCORED_CTE + """,
p AS (SELECT *, coalesce(lag(ts) OVER w = ts - INTERVAL 15 MINUTE, false) AS next,
             lag(dr_flag) OVER w AS last_flag, lag(pred_flag) OVER w AS last_pred
      FROM cls WINDOW w AS (PARTITION BY run_id, model, meter_id ORDER BY ts)),
r AS (SELECT *, sum(CASE WHEN next AND last_flag = dr_flag THEN 0 ELSE 1 END) OVER w AS event,
             sum(CASE WHEN next AND last_pred = pred_flag THEN 0 ELSE 1 END) OVER w AS alarm
      FROM p WINDOW w AS (PARTITION BY run_id, model, meter_id ORDER BY ts)),
ev AS (SELECT run_id, model, dr_flag AS direction, min(ts) AS start, min(ts) FILTER (WHERE pred_flag = dr_flag) AS hit
       FROM r GROUP BY run_id, model, meter_id, dr_flag, event),
al AS (SELECT run_id, model, pred_flag AS direction, bool_or(pred_flag = dr_flag) AS hit
       FROM r GROUP BY run_id, model, meter_id, pred_flag, alarm),
d AS (SELECT run_id, model, CAST(unnest([-1, 1]) AS INT) AS direction FROM groups),
es AS (SELECT run_id, model, direction, count(*) AS n, count(hit) AS hits, avg(date_diff('minute', start, hit)) AS delay FROM ev GROUP BY ALL),
als AS (SELECT run_id, model, direction, count(*) AS n, count(*) FILTER (WHERE NOT hit) AS missed FROM al GROUP BY ALL)
SELECT d.run_id, d.model, d.direction, coalesce(es.n, 0) AS n_events, coalesce(es.hits, 0) AS n_detected,
       es.delay AS mean_delay_min, coalesce(als.n, 0) AS n_alarms, coalesce(als.missed, 0) AS n_false_alarms
FROM d LEFT JOIN es USING (run_id, model, direction) LEFT JOIN als USING (run_id, model, direction)"""

EVENT_THRESHOLD_SQL = SCORED_CTE + """,
t AS (SELECT run_id, model, p_zero, CAST(dr_flag <> 0 AS INT) AS e, CAST(coalesce(pred_flag <> 0, false) AS INT) AS a
      FROM scored WHERE dr_flag IS NOT NULL AND p_zero IS NOT NULL AND NOT isnan(p_zero)),
n AS (SELECT run_id, model, count(*) AS n_rows, sum(e) AS n_events, 2 * sum(a * e) / (sum(a) + sum(e)) AS current_f1
      FROM t GROUP BY ALL),
g AS (SELECT run_id, model, p_zero, count(*) AS n, sum(e) AS gain FROM t GROUP BY ALL),
v AS (SELECT *, sum(n) OVER w AS alarms, sum(gain) OVER w AS hits
      FROM g WINDOW w AS (PARTITION BY run_id, model ORDER BY p_zero)),
s AS (SELECT *, 2 * hits / (alarms + n_events) AS f1, gain / n_events * hits / alarms AS part
      FROM v JOIN n USING (run_id, model) WHERE n_events > 0),
ap AS (SELECT run_id, model, sum(part) AS average_precision FROM s GROUP BY ALL),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY f1 DESC, p_zero) = 1)
SELECT n.run_id, n.model, n.n_rows, n.n_events, average_precision, b.p_zero AS cutoff, b.alarms AS n_alarms, b.f1,
       CASE WHEN n.n_events > 0 THEN n.current_f1 END AS current_f1
FROM n LEFT JOIN ap USING (run_id, model) LEFT JOIN b USING (run_id, model)"""

SCORING_DRIFT_SQL = "WITH " + CURATED_TRAINING_SQL + ", to_score AS (" + INGEST_METER_SCORING_SQL + """),
l AS (UNPIVOT (SELECT site, 1 AS t, temp_c, ghi_wm2, power_kw FROM curated
               UNION ALL SELECT site, 0, temp_c, ghi_wm2, power_kw FROM to_score)
      ON temp_c, ghi_wm2, power_kw INTO NAME measure VALUE v),
g AS (SELECT site, measure FROM (SELECT site FROM curated UNION SELECT site FROM to_score),
             (VALUES ('temp_c'), ('ghi_wm2'), ('power_kw')) m(measure)),
n AS (SELECT site, measure, sum(t) AS nt, sum(1 - t) AS ns FROM l GROUP BY ALL),
s AS (SELECT site, measure, sum(t) OVER w AS ct, sum(1 - t) OVER w AS cs FROM l WINDOW w AS (PARTITION BY site, measure ORDER BY v)),
k AS (SELECT site, measure, max(abs(ct / nt - cs / ns)) AS drift FROM s JOIN n USING (site, measure) WHERE nt > 0 AND ns > 0 GROUP BY ALL)
SELECT g.site, g.measure, coalesce(nt, 0) AS n_training, coalesce(ns, 0) AS n_scoring, drift
FROM g LEFT JOIN n ON g.site IS NOT DISTINCT FROM n.site AND g.measure = n.measure
       LEFT JOIN k ON g.site IS NOT DISTINCT FROM k.site AND g.measure = k.measure"""
