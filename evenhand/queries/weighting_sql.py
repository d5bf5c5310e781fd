"""DuckDB SQL equivalents of the jobs in :mod:`evenhand.queries.weighting`."""

GROUP_SAMPLE_WEIGHTS = """
SELECT call_id, job, 1 / count(DISTINCT job) OVER () / count(*) OVER (PARTITION BY job) AS weight
FROM bank_calls WHERE job IS NOT NULL
"""

OVERLAP_SAMPLE_WEIGHTS = """
SELECT call_id,
       (1 / count(DISTINCT job) OVER () / count(*) OVER (PARTITION BY job)
        + 1 / count(DISTINCT marital) OVER () / count(*) OVER (PARTITION BY marital)
        + 1 / count(DISTINCT education) OVER () / count(*) OVER (PARTITION BY education)) / 3 AS weight
FROM bank_calls WHERE job IS NOT NULL AND marital IS NOT NULL AND education IS NOT NULL
"""

CLASS_SAMPLE_WEIGHTS = """
WITH kept AS (
  SELECT case_id, race, two_year_recid, 1 / count(*) OVER () AS base,
         (CASE race WHEN 'Other' THEN 0.2 WHEN 'Hispanic' THEN 0.1 ELSE 0 END)::DOUBLE
           / count(*) OVER (PARTITION BY race, two_year_recid) AS extra
  FROM screenings WHERE race IS NOT NULL AND two_year_recid IN (0, 1))
SELECT case_id, race, two_year_recid,
       base + extra * (1 - two_year_recid) AS fp_weight, base + extra * two_year_recid AS fn_weight
FROM kept
"""

SHIFT_WEIGHTS_NONNEGATIVE = """
WITH signed AS (
  SELECT account_id, sex,
         (CASE sex WHEN 1 THEN 1.25 ELSE -0.25 END)::DOUBLE / count(*) OVER (PARTITION BY sex) AS raw_weight
  FROM card_accounts WHERE sex IN (1, 2))
SELECT *, raw_weight - least(min(raw_weight) OVER (), 0) AS weight FROM signed
"""
