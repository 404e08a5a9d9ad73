-- Change files not named from the 2010s, with all rows and net I - D rows.
WITH r AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, file_name, op FROM account_changes
  UNION ALL SELECT 'GL_POST', schema_name, file_name, op FROM post_changes)
SELECT table_name, schema_name, file_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE op = 'I') - count(*) FILTER (WHERE op = 'D') AS BIGINT) AS net_rows
FROM r WHERE NOT starts_with(file_name, '201') GROUP BY ALL
