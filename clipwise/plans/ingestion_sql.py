"""DuckDB reference queries for the ingestion jobs."""

_CANDIDATE_FIELDS = """f[1]::BIGINT AS user_id, f[2]::BIGINT AS merchant_id,
  nullif(f[3], 'null')::BIGINT AS coupon_id, nullif(f[4], 'null') AS discount_rate,
  nullif(f[5], 'null')::INT AS distance, try_strptime(f[6], '%Y%m%d')::DATE AS date_received"""
_LOG_FIELDS = f"{_CANDIDATE_FIELDS}, try_strptime(f[7], '%Y%m%d')::DATE AS date_used"


def _is_invalid_date_sql(expr: str) -> str:
    return f"""{expr} <> 'null' AND NOT (regexp_full_match({expr}, '[0-9]{{8}}')
      AND {expr} NOT LIKE '0000%' AND try_strptime({expr}, '%Y%m%d') IS NOT NULL)"""


def _validate_lines_sql(table_name: str, num_fields: int) -> str:
    return rf"""
    SELECT *, CASE WHEN skipped THEN NULL
      WHEN len(f) <> {num_fields} THEN 'wrong number of fields'
      WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad user_id'
      WHEN NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad merchant_id'
      WHEN NOT regexp_full_match(f[3], '[0-9]{{1,18}}|null') THEN 'bad coupon_id'
      WHEN NOT regexp_full_match(f[5], '-?[0-9]{{1,9}}|null') THEN 'bad distance'
      WHEN {_is_invalid_date_sql("f[6]")} THEN 'bad date_received'
      WHEN {_is_invalid_date_sql("f[7]")} THEN 'bad date_used' END AS reason
    FROM (
      SELECT DISTINCT *, regexp_replace(line_text, '\r\z', '') AS line,
             coalesce(line, '') = '' AS skipped, string_split(line, ',') AS f
      FROM {table_name}
    )"""


_VALIDATED_LOG_LINES = _validate_lines_sql("log_lines", 7)

DELIVERED_LOG_ROWS = f"""
SELECT file_id, line_no, delivered_on, {_LOG_FIELDS}
FROM ({_VALIDATED_LOG_LINES}) WHERE NOT skipped AND reason IS NULL"""

LOADED_LOG_LINES = f"SELECT * EXCLUDE (delivered_on) FROM ({DELIVERED_LOG_ROWS})"

LOADED_CANDIDATE_LINES = f"""
SELECT file_id, line_no, {_CANDIDATE_FIELDS}
FROM ({_validate_lines_sql("candidate_lines", 6)}) WHERE NOT skipped AND reason IS NULL"""

QUARANTINED_LOG_LINES = f"""
SELECT file_id, line_no, line_text, reason FROM ({_VALIDATED_LOG_LINES}) WHERE reason IS NOT NULL"""

LOG_FILE_VALIDATION_RESULTS = f"""
SELECT file_id, count(*) FILTER (NOT skipped AND reason IS NULL) AS good_lines,
       count(reason) AS bad_lines, count(*) FILTER (skipped) AS skipped_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, count(reason) = 0 AS accepted
FROM ({_VALIDATED_LOG_LINES}) GROUP BY file_id"""

LOADED_FEATURE_VALUES = r"""
WITH lines AS (
  SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no,
         regexp_replace(unnest(parts), '\r\z', '') AS line
  FROM (SELECT file_id, string_split(csv_text, chr(10)) AS parts FROM feature_files)
), headers AS (
  SELECT file_id, string_split(line, ',') AS names FROM lines
  WHERE line_no = 1 AND list_has_all(names, ['user_id', 'label'])
    AND len(list_distinct(names)) = len(names)
), good AS (
  SELECT file_id, line_no, names, string_split(line, ',') AS fields,
         fields[list_position(names, 'user_id')] AS user_text,
         fields[list_position(names, 'label')] AS label_text
  FROM lines JOIN headers USING (file_id)
  WHERE line_no > 1 AND len(fields) = len(names)
    AND regexp_full_match(user_text, '[0-9]{1,18}') AND label_text IN ('0', '1')
)
SELECT file_id, line_no, user_text::BIGINT AS user_id, label_text::INT AS label, feature,
       CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE) END AS feature_value
FROM (SELECT *, unnest(names) AS feature, unnest(fields) AS field FROM good)
WHERE feature NOT IN ('user_id', 'label', 'day_gap_before', 'day_gap_after')"""

STORED_EVENT_CLASSES = """
SELECT CASE WHEN coupon_id IS NULL THEN 'plain'
            WHEN date_used IS NULL THEN 'unredeemed' ELSE 'redeemed' END AS event_class,
       coalesce(strftime(coalesce(date_used, date_received), '%Y-%m'), 'unknown') AS event_month,
       count(*) AS n_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT merchant_id) AS merchants, count(DISTINCT (user_id, merchant_id)) AS pairs
FROM coupon_log WHERE coupon_id IS NOT NULL OR date_used IS NOT NULL GROUP BY ALL"""
