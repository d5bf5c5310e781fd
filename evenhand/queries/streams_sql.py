"""DuckDB SQL queries that reproduce the final results of :mod:`evenhand.queries.streams`."""

from evenhand.queries.audits_sql import SCORED
from evenhand.queries.reports_sql import FINAL_ERRORS
from evenhand.queries.scoring_sql import SCORES

STREAM_GROUP_AUDIT = f"""
SELECT model_id, group_type, group_value, count(*) AS row_count, avg(wrong) AS zero_one_loss,
       avg(wrong) FILTER (outcome = 0) AS fp_rate, avg(wrong) FILTER (outcome = 1) AS fn_rate
FROM (SELECT DISTINCT * FROM ({SCORED})) UNPIVOT (group_value FOR group_type IN (race, sex, age_band))
GROUP BY model_id, group_type, group_value
"""

STREAM_DAILY_WORST_GROUP = f"""
WITH races AS (
  SELECT model_id, scored_at::DATE AS scored_day, race, count(*) AS n, sum(wrong) AS mistakes
  FROM (SELECT DISTINCT * FROM ({SCORED})) WHERE race IS NOT NULL GROUP BY model_id, scored_day, race)
SELECT model_id, scored_day, sum(n)::BIGINT AS row_count, sum(mistakes) / sum(n) AS population_error,
       max(mistakes / n) AS worst_group_error, first(race ORDER BY mistakes / n DESC, race) AS worst_race
FROM races GROUP BY model_id, scored_day
"""

STREAM_SCORE_MIXTURE = f"""
SELECT case_id, mixture_id, avg((score > 0)::INT) AS positive_share, avg(chance) AS mean_probability
FROM ({SCORES}) WHERE learner = 'logistic' GROUP BY case_id, mixture_id
"""

STREAM_RUN_HISTORY = f"SELECT * EXCLUDE (first_error) FROM ({FINAL_ERRORS})"
