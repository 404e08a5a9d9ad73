-- Rows by kind and change-time range per change file.
WITH r AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, file_name, op, last_modified AS m FROM account_changes
  UNION ALL SELECT 'GL_POST', schema_name, file_name, op, modified_at FROM post_changes)
SELECT table_name, schema_name, file_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE op = 'I') AS BIGINT) AS inserts,
  CAST(count(*) FILTER (WHERE op = 'U') AS BIGINT) AS updates,
  CAST(count(*) FILTER (WHERE op = 'D') AS BIGINT) AS deletes,
  CAST(count(*) FILTER (WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')) AS BIGINT) AS other,
  min(m) AS min_modified, max(m) AS max_modified
FROM r GROUP BY ALL
