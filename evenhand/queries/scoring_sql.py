"""DuckDB SQL equivalents of the jobs in :mod:`evenhand.queries.scoring`."""


def _is_finite_list_sql(list_expr: str, length: object) -> str:
    """Build a SQL predicate that checks that a list has exactly ``length`` elements, all finite."""
    return f"len({list_expr}) = {length} AND len([v FOR v IN {list_expr} IF isfinite(v)]) = {length}"


_CASES = """
SELECT case_id, race, sex, two_year_recid AS label,
       [age, (sex = 'Male')::INT, priors_count, (c_charge_degree = 'M')::INT, juv_fel_count]::DOUBLE[] AS x
FROM screenings WHERE list_count(x) = 5
"""

SCORES = f"""
WITH cases AS MATERIALIZED ({_CASES}),
models AS MATERIALIZED (
  SELECT * FROM saved_models
  WHERE dataset = 'screenings' AND learner IN ('logistic', 'paired', 'perceptron')
    AND isfinite(intercept) AND {_is_finite_list_sql("coefficients", 5)})
SELECT *, intercept + list_dot_product(coefficients, x) AS score, 1 / (1 + exp(-score)) AS chance,
       ((score > 0)::INT <> label)::INT AS wrong, least(greatest(chance, 1e-15), 1 - 1e-15) AS clipped,
       -ln(CASE label WHEN 1 THEN clipped ELSE 1 - clipped END) AS loss
FROM cases, models
"""

SCORE_MODELS = f"""
SELECT case_id, mixture_id, round_no, score, CASE learner WHEN 'logistic' THEN chance END AS probability,
       (score > 0)::INT AS prediction
FROM ({SCORES})
"""

SCORE_NETWORKS = f"""
WITH cases AS MATERIALIZED ({_CASES}),
networks AS MATERIALIZED (
  SELECT * FROM saved_models
  WHERE dataset = 'screenings' AND learner = 'mlp' AND len(hidden_units) > 0 AND isfinite(intercept)
    AND {_is_finite_list_sql("coefficients", "len(hidden_units)")}
    AND len([u FOR u IN hidden_units IF isfinite(u.bias) AND {_is_finite_list_sql("u.weights", 5)}]) = len(hidden_units)),
scored AS (
  SELECT *, intercept + list_dot_product(
              coefficients, [greatest(0, u.bias + list_dot_product(u.weights, x)) FOR u IN hidden_units]) AS z
  FROM cases, networks)
SELECT case_id, mixture_id, round_no, 1 / (1 + exp(-z)) AS probability, (z > 0)::INT AS prediction FROM scored
"""

SCORE_MIXTURE_EXPECTED = f"""
SELECT case_id, mixture_id, count(*)::INT AS model_count, avg(wrong) AS expected_zero_one,
       avg(loss) AS expected_log_loss
FROM ({SCORES}) WHERE learner = 'logistic' AND label IN (0, 1) GROUP BY case_id, mixture_id
"""

EVALUATE_SAVED_MIXTURES = f"""
SELECT mixture_id, group_type, group_value, count(DISTINCT case_id) AS row_count, avg(wrong) AS zero_one_loss,
       avg(wrong) FILTER (label = 0) AS fp_rate, avg(wrong) FILTER (label = 1) AS fn_rate
FROM (SELECT * FROM ({SCORES}) WHERE race IS NOT NULL AND label IN (0, 1))
UNPIVOT (group_value FOR group_type IN (race, sex))
GROUP BY mixture_id, group_type, group_value
"""

PENALIZED_LOG_LOSS = f"""
SELECT mixture_id, round_no, race, avg(loss) AS log_loss,
       avg(loss) + list_sum([abs(c) FOR c IN coefficients]) AS l1_loss,
       avg(loss) + list_sum([c * c FOR c IN coefficients]) / 2 AS l2_loss
FROM ({SCORES}) WHERE learner = 'logistic' AND race IS NOT NULL AND label IN (0, 1)
GROUP BY mixture_id, round_no, race, coefficients
"""

_RENTALS_AND_MODELS = f"""
WITH rentals AS MATERIALIZED (
  SELECT seasons, rented_bike_count AS label,
         [hour_of_day, temperature, humidity, wind_speed, visibility, dew_point, solar_radiation, rainfall,
          snowfall, (holiday = 'Holiday')::INT, (functioning_day = 'Yes')::INT] AS x
  FROM bike_rentals WHERE seasons IS NOT NULL AND label IS NOT NULL AND {_is_finite_list_sql("x", 11)}),
models AS MATERIALIZED (
  SELECT * FROM saved_models
  WHERE dataset = 'bike_rentals' AND learner = 'linear' AND isfinite(intercept) AND {_is_finite_list_sql("coefficients", 11)})
"""

GROUP_ABSOLUTE_ERROR = f"""{_RENTALS_AND_MODELS}
SELECT mixture_id, round_no, seasons, count(*) AS row_count, avg(miss) AS mean_error, max(miss) AS largest_error
FROM (SELECT *, abs(label - intercept - list_dot_product(coefficients, x)) AS miss FROM rentals, models)
GROUP BY mixture_id, round_no, seasons
"""

GROUP_SQUARED_ERROR = f"""{_RENTALS_AND_MODELS}
SELECT mixture_id, round_no, seasons, count(*) AS row_count,
       avg((label - intercept - list_dot_product(coefficients, x)) ^ 2) AS squared_error
FROM rentals, models GROUP BY mixture_id, round_no, seasons
"""
