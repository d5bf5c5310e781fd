"""DuckDB SQL equivalents of the jobs in :mod:`evenhand.queries.preparation`."""

from evenhand.queries.files_sql import FIELD_NUMBERS, FILE_SEPARATORS


def _one_hot_sql(column: str, source_table: str = "kept") -> str:
    """Build SQL that one-hot encodes a categorical column using its distinct values in ``source_table``."""
    return f"""(
      SELECT CASE WHEN len(levels) < 2 THEN [0.0::DOUBLE]
                  ELSE [(level = r.{column})::DOUBLE FOR level IN levels[1 + (len(levels) = 2)::INT:]] END
      FROM (SELECT list(DISTINCT {column} ORDER BY {column}) AS levels FROM {source_table}))"""


def _feature_vector_sql(
    columns: str, categorical_columns: str, source_table: str = "kept"
) -> str:
    """Build SQL for the feature vector of row ``r``. Both column lists are space-separated strings."""
    expressions = [
        (
            _one_hot_sql(name, source_table)
            if name in categorical_columns.split()
            else f"[{name}::DOUBLE]"
        )
        for name in columns.split()
    ]
    return f"flatten([{', '.join(expressions)}])"


_CALL_TEXT_COLUMNS = (
    "job marital education in_default housing loan contact call_month poutcome"
)
_CALL_LEADING_COLUMNS = (
    "age marital education in_default balance housing loan contact call_day"
)
_CALL_TRAILING_COLUMNS = "duration campaign pdays previous poutcome"
_ACCOUNT_NUMERIC_COLUMNS = "limit_bal age " + " ".join(
    f"{prefix}{month}"
    for prefix in ("pay_", "bill_amt", "pay_amt")
    for month in range(1, 7)
)
_FIRE_NUMERIC_COLUMNS = ", ".join(
    f"n[list_position(h, '{name}')] AS {name}"
    for name in "X Y FFMC DMC DC ISI temp RH wind rain area".split()
)

PREPARE_DATASET = f"""
WITH kept AS (
  SELECT *, min(case_id) OVER (PARTITION BY race) AS race_start, min(case_id) OVER (PARTITION BY sex) AS sex_start
  FROM screenings
  WHERE race NOT IN ('Asian', 'Native American')
    AND COLUMNS(* EXCLUDE (screened_at, c_charge_desc)) IS NOT NULL),
labels AS (SELECT count(DISTINCT two_year_recid) = 2 AS is_binary, max(two_year_recid) AS greater FROM kept)
SELECT case_id, race, sex,
       (dense_rank() OVER (ORDER BY race_start) - 1)::INT AS race_id,
       (dense_rank() OVER (ORDER BY sex_start) - 1)::INT AS sex_id,
       {_feature_vector_sql("age priors_count c_charge_degree juv_fel_count", "c_charge_degree")} AS features,
       (CASE WHEN is_binary THEN (two_year_recid = greater)::INT ELSE two_year_recid END)::DOUBLE AS label,
       is_binary
FROM kept AS r, labels
"""

PREPARE_SPARSE_DATASET = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY l_partkey) AS part, dense_rank() OVER (ORDER BY l_suppkey) AS supplier,
         dense_rank() OVER (ORDER BY l_linestatus) AS status
  FROM lineitem
  WHERE COLUMNS(['l_partkey', 'l_suppkey', 'l_returnflag', 'l_linestatus']) IS NOT NULL
    AND isfinite(COLUMNS(['l_quantity', 'l_discount', 'l_tax', 'l_extendedprice']))),
widths AS (
  SELECT if(max(part) > 2, max(part), 1) AS parts, if(max(supplier) > 2, max(supplier), 1) AS suppliers,
         if(max(status) > 2, max(status), 1) AS statuses
  FROM ranked),
listed AS (
  SELECT *, [entry FOR entry IN [
    {'place': part - 1 - (parts = 1)::INT, 'value': (part > (parts = 1)::INT)::DOUBLE},
    {'place': parts + supplier - 1 - (suppliers = 1)::INT, 'value': (supplier > (suppliers = 1)::INT)::DOUBLE},
    {'place': parts + suppliers, 'value': l_quantity},
    {'place': parts + suppliers + 1, 'value': l_discount},
    {'place': parts + suppliers + 2, 'value': l_tax},
    {'place': parts + suppliers + 2 + status - (statuses = 1)::INT, 'value': (status > (statuses = 1)::INT)::DOUBLE}
  ] IF entry.value <> 0] AS entries
  FROM ranked, widths)
SELECT l_orderkey, l_linenumber, l_returnflag AS group_value, l_extendedprice AS label,
       parts + suppliers + 3 + statuses AS feature_count,
       [entry.place FOR entry IN entries] AS feature_positions, [entry.value FOR entry IN entries] AS feature_values
FROM listed
"""

FIRES = f"""
WITH split AS (
  SELECT file_id, line_no, string_split(raw_line, separator) AS f, {FIELD_NUMBERS} AS n
  FROM csv_lines JOIN ({FILE_SEPARATORS}) USING (file_id) WHERE dataset = 'fires'),
named AS (
  SELECT file_id, line_no, nullif(f[list_position(h, 'month')], '') AS month,
         nullif(f[list_position(h, 'day')], '') AS day, {_FIRE_NUMERIC_COLUMNS}
  FROM split JOIN (SELECT file_id, f AS h FROM split WHERE line_no = 1) USING (file_id)
  WHERE line_no > 1 AND len(f) = len(h))
SELECT * FROM named WHERE COLUMNS(*) IS NOT NULL
"""

PREPARE_CSV_DATASET = f"""
WITH kept AS ({FIRES})
SELECT file_id, line_no, month AS group_value,
       {_feature_vector_sql("X Y day FFMC DMC DC ISI temp RH wind rain", "day")} AS features, area AS label
FROM kept AS r
"""

REUSE_PREPARED_DATASET = f"""
WITH kept AS (SELECT * FROM card_accounts WHERE isfinite(COLUMNS(*)::DOUBLE))
SELECT account_id, sex,
       {_feature_vector_sql(f"sex education marriage {_ACCOUNT_NUMERIC_COLUMNS}", "sex education marriage")} AS features,
       default_next_month::DOUBLE AS label
FROM kept AS r
"""

ONE_HOT_ENCODE = f"""
WITH kept AS (SELECT * FROM bank_calls WHERE COLUMNS(* EXCLUDE (y)) IS NOT NULL)
SELECT call_id, {_feature_vector_sql(f"job {_CALL_LEADING_COLUMNS} call_month {_CALL_TRAILING_COLUMNS}", _CALL_TEXT_COLUMNS)} AS features FROM kept AS r
"""

ENCODE_NEW_ROWS = f"""
WITH kept AS (SELECT * FROM bank_calls WHERE COLUMNS(* EXCLUDE (job, y)) IS NOT NULL),
earlier AS (SELECT * FROM kept WHERE call_month NOT IN ('oct', 'nov', 'dec'))
SELECT call_id, {_feature_vector_sql(f"{_CALL_LEADING_COLUMNS} {_CALL_TRAILING_COLUMNS}", _CALL_TEXT_COLUMNS, "earlier")} AS features,
       (marital NOT IN (SELECT marital FROM earlier))::INT
       + (education NOT IN (SELECT education FROM earlier))::INT
       + (in_default NOT IN (SELECT in_default FROM earlier))::INT
       + (housing NOT IN (SELECT housing FROM earlier))::INT
       + (loan NOT IN (SELECT loan FROM earlier))::INT
       + (contact NOT IN (SELECT contact FROM earlier))::INT
       + (poutcome NOT IN (SELECT poutcome FROM earlier))::INT AS unseen_count
FROM kept AS r WHERE call_month IN ('oct', 'nov', 'dec')
"""

BINARIZE_LABEL = """
SELECT call_id, y, CASE WHEN count(DISTINCT y) OVER () = 2 THEN (y = max(y) OVER ())::INT END AS label
FROM bank_calls
"""

LABEL_PROFILE = """
WITH labels AS (
  SELECT 'screenings' AS dataset, two_year_recid::DOUBLE AS raw FROM screenings
  UNION ALL SELECT 'bike_rentals', rented_bike_count FROM bike_rentals
  UNION ALL SELECT 'card_accounts', default_next_month FROM card_accounts
  UNION ALL SELECT 'communities', violentcrimesperpop FROM communities
  UNION ALL SELECT unnest(['screenings', 'bike_rentals', 'card_accounts', 'communities']), NULL)
SELECT dataset, count(y) AS label_count, count(DISTINCT y) = 2 AS is_binary, min(y) AS lowest,
       max(y) AS highest, 1 / nullif(max(abs(y)), 0) ^ 2 AS step_scale
FROM (SELECT dataset, CASE WHEN isfinite(raw) THEN raw END AS y FROM labels) GROUP BY dataset
"""

RESCALE_POW10 = """
WITH vectors AS (
  SELECT 'card_accounts' AS dataset, account_id AS row_id,
         list_value(*COLUMNS(* EXCLUDE (account_id, sex, education, marriage, default_next_month))) AS raw
  FROM card_accounts
  UNION ALL
  SELECT 'communities', row_no, list_value(*COLUMNS(* EXCLUDE (row_no, violentcrimesperpop))) FROM communities),
entries AS (
  SELECT dataset, row_id, generate_subscripts(raw, 1) AS position,
         unnest([CASE WHEN isfinite(v) THEN v END FOR v IN raw]) AS x
  FROM vectors),
scaled AS (
  SELECT *, x / coalesce(10 ^ floor(log10(nullif(max(abs(x)) OVER whole, 0))), 1) AS feature
  FROM entries WINDOW whole AS (PARTITION BY dataset, position))
SELECT dataset, row_id, list(feature ORDER BY position) AS features FROM scaled GROUP BY dataset, row_id
"""

SPLIT_STRATIFIED = """
WITH ranked AS (
  SELECT case_id, race, count(*) OVER (PARTITION BY race) AS n,
         row_number() OVER (PARTITION BY race ORDER BY md5('4235255:' || case_id)) AS place
  FROM screenings WHERE race IS NOT NULL)
SELECT case_id, race, CASE WHEN place <= ceil(n / 4) THEN 'validation' ELSE 'train' END AS split_name,
       n AS group_rows, ceil(n / 4)::BIGINT AS validation_rows
FROM ranked
"""

SPLIT_RANDOM = """
WITH ranked AS (
  SELECT case_id, race, sex, count(*) OVER () AS n, row_number() OVER (ORDER BY md5('4235255:' || case_id)) AS place
  FROM screenings WHERE race IS NOT NULL AND sex IS NOT NULL)
SELECT case_id, race, sex, CASE WHEN place <= ceil(n / 4) THEN 'validation' ELSE 'train' END AS split_name,
       ceil(n / 4)::BIGINT AS validation_rows
FROM ranked
"""

GROUP_SIZES = """
WITH kept AS (SELECT case_id, race, sex FROM screenings WHERE race IS NOT NULL AND sex IS NOT NULL)
SELECT group_type, group_value,
       (row_number() OVER (PARTITION BY group_type ORDER BY min(case_id)) - 1)::INT AS group_id,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM kept) AS row_share
FROM kept UNPIVOT (group_value FOR group_type IN (race, sex)) GROUP BY group_type, group_value
"""

GROUP_CLASS_COUNTS = """
SELECT group_type, group_value, count(*) FILTER (y = 'yes') AS positives, count(*) FILTER (y = 'no') AS negatives
FROM bank_calls UNPIVOT (group_value FOR group_type IN (job, marital, education))
WHERE y IN ('yes', 'no') GROUP BY group_type, group_value
"""
