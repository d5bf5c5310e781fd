"""DuckDB SQL equivalents of the jobs in :mod:`evenhand.queries.reports`."""

from evenhand.queries.audits_sql import on_frontier

VALIDATE_RUN_SETTINGS = """
WITH filled AS (
  SELECT run_id, coalesce(learner, '') AS learner, coalesce(loss, '') AS loss, relaxed IS TRUE AS relaxed,
         equal_error IS TRUE AS equal_error, coalesce(gamma, 0) AS gamma,
         loss IN ('FP', 'FN', 'FP-Log-Loss', 'FN-Log-Loss') IS TRUE AS is_rate
  FROM run_settings)
SELECT run_id,
       CASE WHEN loss LIKE '%Log-Loss' AND learner NOT IN ('logistic', 'mlp') THEN 'no_probabilities'
            WHEN relaxed AND equal_error THEN 'equal_and_relaxed'
            WHEN learner NOT IN ('logistic', 'mlp', 'linear', 'perceptron', 'paired') THEN 'unknown_learner'
            WHEN learner <> 'linear' AND NOT is_rate AND loss NOT IN ('0/1 Loss', 'Log-Loss') THEN 'unknown_loss'
       END AS refusal,
       CASE WHEN refusal IS NOT NULL THEN NULL WHEN learner = 'linear' THEN 'MSE' ELSE loss END AS effective_loss,
       CASE WHEN refusal IS NOT NULL THEN NULL WHEN relaxed THEN 'relaxed'
            WHEN equal_error AND learner <> 'linear' THEN 'equal_error' ELSE 'minimax' END AS run_mode,
       CASE WHEN refusal IS NULL THEN [w FOR w IN [
         CASE WHEN relaxed AND gamma = 0 THEN 'zero_gamma' END,
         CASE WHEN NOT relaxed AND NOT equal_error AND is_rate THEN 'trivial_rate' END,
         CASE WHEN equal_error AND learner <> 'paired' THEN 'shifted_weights' END,
         CASE WHEN learner = 'linear' AND (equal_error OR loss <> 'MSE') THEN 'fallback' END] IF w IS NOT NULL]
       END AS warnings
FROM filled
"""

MIXTURE_ERROR_CURVES = """
SELECT run_id, split_name, metric, group_type, group_value, round_no, round_error,
       count(*) OVER so_far AS rounds_counted, avg(round_error) OVER so_far AS mixture_error
FROM (SELECT DISTINCT * EXCLUDE (logged_at) FROM round_errors WHERE isfinite(round_error))
WINDOW so_far AS (PARTITION BY run_id, split_name, metric, group_type, group_value ORDER BY round_no)
"""

FINAL_ERRORS = f"""
SELECT run_id, split_name, metric, group_type, group_value, count(*) AS rounds_counted,
       max(round_no) AS last_round, arg_min(round_error, round_no) AS first_error,
       arg_max(round_error, round_no) AS last_error, arg_max(mixture_error, round_no) AS mixture_error
FROM ({MIXTURE_ERROR_CURVES}) GROUP BY run_id, split_name, metric, group_type, group_value
"""


def _group_and_population_ctes(series_sql: str) -> str:
    """Build the ``groups`` and ``population`` CTEs, which share the join key ``population_metric``."""
    return f"""
    series AS ({series_sql}),
    groups AS (
      SELECT *, CASE WHEN metric[:2] IN ('FP', 'FN') THEN '0/1 Loss' ELSE metric END AS population_metric
      FROM series WHERE NOT (group_type = 'population' AND group_value = 'all')),
    population AS (
      SELECT * RENAME (metric AS population_metric)
      FROM series WHERE group_type = 'population' AND group_value = 'all')"""


ERROR_TRAJECTORY = f"""
WITH {_group_and_population_ctes(MIXTURE_ERROR_CURVES)}
SELECT run_id, split_name, metric, round_no, p.mixture_error AS population_error,
       g.mixture_error AS worst_group_error, g.group_type AS worst_group_type, g.group_value AS worst_group_value
FROM groups AS g LEFT JOIN population AS p USING (run_id, split_name, population_metric, round_no)
QUALIFY row_number() OVER (
  PARTITION BY run_id, split_name, metric, round_no ORDER BY g.mixture_error DESC, g.group_type, g.group_value) = 1
"""

_TRAJECTORY_ENDPOINTS = f"""
WITH {_group_and_population_ctes(FINAL_ERRORS)}
SELECT run_id, split_name, metric, max(g.last_round) AS rounds_used, max(p.first_error) AS first_x,
       max(p.mixture_error) AS x, max(g.mixture_error) AS y
FROM groups AS g LEFT JOIN population AS p USING (run_id, split_name, population_metric)
GROUP BY run_id, split_name, metric
"""

RUN_SUMMARY = f"""
SELECT r.run_id, rounds_used, first_x AS first_population_error, x AS final_population_error,
       y AS worst_group_error, CASE WHEN relaxed AND isfinite(gamma) THEN y > gamma + 0.001 END AS infeasible
FROM run_settings AS r
LEFT JOIN ({_TRAJECTORY_ENDPOINTS}) AS e ON e.run_id = r.run_id AND metric = loss AND split_name = 'train'
"""

GAMMA_RANGE = f"""
WITH bounds AS (
  SELECT run_id, equal_error IS TRUE AS single,
         CASE WHEN loss[:2] IN ('FP', 'FN') AND equal_error IS NOT TRUE THEN 0 ELSE y END AS gamma_low,
         first(worst_group_error ORDER BY population_error, worst_group_error) AS gamma_high
  FROM run_settings JOIN ({ERROR_TRAJECTORY}) USING (run_id) JOIN ({_TRAJECTORY_ENDPOINTS}) USING (run_id, split_name, metric)
  WHERE sweep_id IS NOT NULL AND relaxed IS NOT TRUE AND split_name = 'train' AND metric = loss
    AND population_error IS NOT NULL
  GROUP BY run_id, single, gamma_low)
SELECT run_id, i::INT AS step_no, gamma_low, gamma_high, gamma_low + i * (gamma_high - gamma_low) / 5 AS gamma
FROM bounds, range(6) AS steps(i) WHERE i = 0 OR (NOT single AND gamma_high > gamma_low)
"""

GAMMA_TRADEOFF = f"""
SELECT sweep_id, run_id, split_name, metric, gamma, x AS population_error, y AS worst_group_error
FROM run_settings JOIN ({_TRAJECTORY_ENDPOINTS}) USING (run_id) WHERE sweep_id IS NOT NULL AND relaxed
"""

_SWEEP_JOIN_CONDITION = "{other}.sweep_id = p.sweep_id AND {other}.split_name = p.split_name AND {other}.metric = p.metric"

PARETO_FRONTIER = f"""
WITH points AS MATERIALIZED (
  SELECT sweep_id, split_name, metric, population_error AS x, worst_group_error AS y, min(run_id) AS run_id
  FROM ({GAMMA_TRADEOFF}) WHERE population_error IS NOT NULL GROUP BY sweep_id, split_name, metric, x, y)
SELECT sweep_id, split_name, metric,
       (row_number() OVER (PARTITION BY sweep_id, split_name, metric ORDER BY x))::INT AS vertex_no,
       run_id, x AS population_error, y AS worst_group_error
FROM points AS p WHERE {on_frontier(_SWEEP_JOIN_CONDITION)}
"""

VALIDATION_GAP = f"""
WITH own AS (SELECT * FROM ({MIXTURE_ERROR_CURVES}) JOIN run_settings USING (run_id) WHERE metric = loss)
SELECT run_id, group_type, group_value, count(*) AS rounds_counted, avg(t.round_error) AS train_error,
       avg(v.round_error) AS validation_error, validation_error - train_error AS gap
FROM own AS t JOIN own AS v USING (run_id, group_type, group_value, round_no)
WHERE t.split_name = 'train' AND v.split_name = 'validation'
GROUP BY run_id, group_type, group_value
"""
