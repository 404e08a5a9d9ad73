-- Change files per table and schema, with the time in their names and the apply order.
WITH f AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, file_name, count(*) AS rows_ FROM account_changes GROUP BY ALL
  UNION ALL SELECT 'GL_POST', schema_name, file_name, count(*) FROM post_changes GROUP BY ALL)
SELECT table_name, schema_name, file_name, replace(split_part(file_name, '.', 1), '-', '') AS file_ts,
  CAST(strptime(replace(split_part(file_name, '.', 1), '-', ''), '%Y%m%d%H%M%S%g') AS TIMESTAMP) AS file_time,
  CAST(rows_ AS BIGINT) AS rows,
  CAST(row_number() OVER (PARTITION BY table_name, schema_name ORDER BY file_name) AS BIGINT) AS apply_order
FROM f
