"""DuckDB SQL equivalents of the jobs in :mod:`evenhand.queries.files`."""

CLEAN_CENSUS_FILE = """
WITH split AS (SELECT line_id, string_split(raw_line, ',') AS f FROM census_lines)
SELECT line_id,
       try_cast(f[1] AS INT) AS age, nullif(f[2], '') AS workclass, try_cast(f[3] AS INT) AS fnlwgt,
       nullif(f[4], '') AS education, try_cast(f[5] AS INT) AS education_num,
       nullif(f[6], '') AS marital_status, nullif(f[7], '') AS occupation, nullif(f[8], '') AS relationship,
       nullif(f[9], '') AS race, nullif(f[10], '') AS sex, try_cast(f[11] AS INT) AS capital_gain,
       try_cast(f[12] AS INT) AS capital_loss, try_cast(f[13] AS INT) AS hours_per_week,
       nullif(f[14], '') AS native_country, (f[15] = ' >50K')::INT AS income
FROM split
WHERE len(f) = 15 AND f[15] IN (' <=50K', ' >50K')
  AND list_bool_and([regexp_full_match(f[i], '( *-?[0-9]{1,9} *)?') FOR i IN [1, 3, 5, 11, 12, 13]])
"""

CLEAN_CREDIT_FILE = r"""
WITH split AS (SELECT line_id, regexp_extract_all(raw_line, '[^ \t\n\v\f\r]+') AS f FROM credit_lines),
decoded AS (
  SELECT line_id,
         [try_cast(CASE WHEN i IN (1, 3, 4, 6, 7, 9, 10, 12, 14, 15, 17, 19, 20)
                        THEN regexp_extract(f[i], '[0-9]$')
                        ELSE regexp_extract(f[i], '^-?[0-9]{1,9}$') END AS INT) FOR i IN range(1, 22)] AS v
  FROM split WHERE len(f) = 21)
SELECT line_id, v[1] AS account_balance, v[2] AS duration_months, v[3] AS payment_status, v[4] AS purpose,
       v[5] AS credit_amount, v[6] AS savings, v[7] AS employment_length, v[8] AS instalment_percent,
       v[9] AS sex_marital_status, v[10] AS guarantors, v[11] AS address_duration,
       v[12] AS most_valuable_asset, v[13] AS age, v[14] AS concurrent_credits, v[15] AS apartment_type,
       v[16] AS credits_at_bank, v[17] AS occupation, v[18] AS dependents, v[19] AS telephone,
       v[20] AS foreign_worker, v[21] - 1 AS creditability
FROM decoded WHERE list_count(v) = 21 AND v[21] IN (1, 2)
"""

CLEAN_COMMUNITIES_FILE = """
WITH shares AS (
  SELECT *, [CASE WHEN NOT isnan(s) THEN s END
             FOR s IN [racepctblack, racepctwhite, racepctasian, racepcthisp]] AS known
  FROM communities)
SELECT row_no,
       CASE WHEN list_count(known) > 0
            THEN ['black', 'white', 'asian', 'hispanic'][list_position(known, list_max(known))]
       END AS plurality_race,
       * EXCLUDE (row_no, racepctblack, racepctwhite, racepctasian, racepcthisp, known)
FROM shares
"""

# Casts the field list ``f`` to doubles. Values that aren't plain decimals become null.
FIELD_NUMBERS = r"[CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN v::DOUBLE END FOR v IN f]"

COMBINE_WINE_FILES = f"""
WITH wine AS (SELECT * FROM csv_lines WHERE dataset IN ('wine_white', 'wine_red')),
headers AS (SELECT file_id, string_split(replace(raw_line, '"', ''), ';') AS h FROM wine WHERE line_no = 1),
records AS (
  SELECT *, string_split(raw_line, ';') AS f, {FIELD_NUMBERS} AS n
  FROM wine JOIN headers USING (file_id) WHERE line_no > 1)
SELECT file_id, line_no,
       n[list_position(h, 'fixed_acidity')] AS fixed_acidity,
       n[list_position(h, 'volatile_acidity')] AS volatile_acidity,
       n[list_position(h, 'citric_acid')] AS citric_acid,
       n[list_position(h, 'residual_sugar')] AS residual_sugar,
       n[list_position(h, 'chlorides')] AS chlorides,
       n[list_position(h, 'free_sulfur')] AS free_sulfur,
       n[list_position(h, 'total_sulfur')] AS total_sulfur,
       n[list_position(h, 'density')] AS density,
       n[list_position(h, 'ph')] AS ph,
       n[list_position(h, 'sulphates')] AS sulphates,
       n[list_position(h, 'alcohol')] AS alcohol,
       n[list_position(h, 'quality')] AS quality,
       dataset[6:] AS color
FROM records WHERE len(f) = len(h)
"""

FILE_SEPARATORS = """
SELECT file_id, CASE WHEN bool_or(contains(raw_line, ';')) THEN ';' ELSE ',' END AS separator
FROM csv_lines WHERE line_no IN (1, 2) GROUP BY file_id
"""

READ_CSV_SNIFFED = rf"""
WITH split AS (
  SELECT file_id, line_no, raw_line, separator,
         [CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END
          FOR v IN regexp_extract_all(
            raw_line || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1)] AS f
  FROM csv_lines JOIN ({FILE_SEPARATORS}) USING (file_id)),
cells AS (
  SELECT file_id, body.line_no, generate_subscripts(body.f, 1)::INT AS column_no, body.separator,
         unnest(header.f) AS column_name, nullif(unnest(body.f), '') AS text_value
  FROM split AS body JOIN split AS header USING (file_id)
  WHERE header.line_no = 1 AND body.line_no > 1 AND body.raw_line <> '' AND len(body.f) = len(header.f))
SELECT file_id, line_no, column_no, separator, column_name,
       CASE WHEN bool_and(regexp_full_match(text_value, '-?[0-9]+')) OVER whole THEN 'integer'
            WHEN NOT bool_and(regexp_full_match(text_value, '-?[0-9]+(\.[0-9]+)?')) OVER whole THEN 'text'
            ELSE 'decimal' END AS column_type,
       text_value,
       CASE WHEN column_type <> 'text' THEN try_cast(text_value AS DOUBLE) END AS number_value
FROM cells WINDOW whole AS (PARTITION BY file_id, column_no)
"""

READ_CSV_MULTILINE_RECORDS = """
SELECT case_id, nullif(race, '') AS race, nullif(sex, '') AS sex, age, priors_count,
       nullif(c_charge_degree, '') AS c_charge_degree, juv_fel_count, two_year_recid,
       nullif(c_charge_desc, '') AS c_charge_desc
FROM screenings
"""
