-- Change rows per table, schema, file day and kind.
WITH r AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, file_name, op FROM account_changes
  UNION ALL SELECT 'GL_POST', schema_name, file_name, op FROM post_changes)
SELECT table_name, schema_name, CAST(strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS day,
  CASE WHEN op IN ('I', 'U', 'D') THEN op ELSE 'other' END AS kind, CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY ALL
