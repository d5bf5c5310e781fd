"""DuckDB reference queries for :mod:`evenhand.queries.audits`."""

SCORED = """
SELECT *, ((probability > 0.5)::INT <> outcome)::INT AS wrong,
       least(greatest(probability, 1e-15), 1 - 1e-15) AS clipped,
       -ln(CASE outcome WHEN 1 THEN clipped ELSE 1 - clipped END) AS loss
FROM predictions WHERE outcome IN (0, 1) AND probability BETWEEN 0 AND 1
"""


def on_frontier(join_condition: str = "true") -> str:
    """Build a SQL predicate for whether row ``p`` of ``points`` (x, y) is on the convex Pareto frontier.

    The row must not be dominated by another point ``a``, nor lie on or above a chord from ``a`` to ``b``.
    """
    return f"""(
      NOT EXISTS (
        SELECT 1 FROM points AS a
        WHERE {join_condition.format(other="a")} AND a.x <= p.x AND a.y <= p.y AND (a.x < p.x OR a.y < p.y))
      AND NOT EXISTS (
        SELECT 1 FROM points AS a, points AS b
        WHERE {join_condition.format(other="a")} AND {join_condition.format(other="b")} AND a.x < p.x AND p.x < b.x
          AND (p.y - a.y) * (b.x - a.x) >= (b.y - a.y) * (p.x - a.x)))"""


GROUP_ZERO_ONE_LOSS = f"""
SELECT model_id, race, count(*) AS row_count, sum(wrong)::BIGINT AS wrong_count, avg(wrong) AS zero_one_loss
FROM ({SCORED}) WHERE race IS NOT NULL GROUP BY model_id, race
"""

GROUP_ERROR_RATES = f"""
SELECT model_id, race, count(*) FILTER (outcome = 0) AS negatives, count(*) FILTER (outcome = 1) AS positives,
       avg(wrong) FILTER (outcome = 0) AS fp_rate, avg(wrong) FILTER (outcome = 1) AS fn_rate
FROM ({SCORED}) WHERE race IS NOT NULL GROUP BY model_id, race
"""

GROUP_LOG_LOSS = f"""
SELECT model_id, age_band, count(*) AS row_count, avg(loss) AS log_loss
FROM ({SCORED}) WHERE age_band IS NOT NULL GROUP BY model_id, age_band
"""

GROUP_ONE_SIDED_LOG_LOSS = f"""
SELECT model_id, race, avg(wrong * loss) FILTER (outcome = 0) AS fp_log_loss,
       avg(wrong * loss) FILTER (outcome = 1) AS fn_log_loss
FROM ({SCORED}) WHERE race IS NOT NULL GROUP BY model_id, race
"""

POPULATION_ERROR = f"""
SELECT model_id, count(*) AS row_count, avg((outcome - probability) ^ 2) AS squared_error,
       avg(wrong) AS zero_one_loss, avg(loss) AS log_loss
FROM ({SCORED}) GROUP BY model_id
"""

AUDIT_ALL_GROUPS = f"""
WITH members AS (
  SELECT * FROM (SELECT *, 'all' AS population FROM ({SCORED}))
  UNPIVOT (group_value FOR group_type IN (race, sex, age_band, population))),
costs AS (
  SELECT model_id, group_type, group_value, unnest([
    {{'metric': '0/1 Loss', 'counts': true, 'cost': wrong::DOUBLE}},
    {{'metric': 'Log-Loss', 'counts': true, 'cost': loss}},
    {{'metric': 'FP', 'counts': outcome = 0, 'cost': wrong::DOUBLE}},
    {{'metric': 'FN', 'counts': outcome = 1, 'cost': wrong::DOUBLE}},
    {{'metric': 'FP-Log-Loss', 'counts': outcome = 0, 'cost': wrong * loss}},
    {{'metric': 'FN-Log-Loss', 'counts': outcome = 1, 'cost': wrong * loss}}], recursive := true)
  FROM members)
SELECT model_id, metric, group_type, group_value, count(*) FILTER (counts) AS denominator,
       avg(cost) FILTER (counts) AS mean_loss, avg(cost * counts::INT) AS loss_per_row
FROM costs WHERE group_type <> 'population' OR metric IN ('0/1 Loss', 'Log-Loss')
GROUP BY model_id, metric, group_type, group_value
"""

MODEL_FRONTIER = f"""
WITH races AS (
  SELECT model_id, race, count(*) AS n, favg(loss) AS error FROM ({SCORED})
  WHERE race IS NOT NULL GROUP BY model_id, race),
points AS MATERIALIZED (
  SELECT model_id, fsum(n * error) / sum(n) AS x, max(error) AS y, first(race ORDER BY error DESC, race) AS worst
  FROM races GROUP BY model_id)
SELECT model_id, x AS population_error, y AS worst_group_error, worst AS worst_race, {on_frontier()} AS on_frontier
FROM points AS p
"""
