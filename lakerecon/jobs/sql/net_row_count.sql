-- Lake row count: full load (keyed table: non-NULL keys) + I rows - D rows.
WITH a AS (
  SELECT schema_name, CASE WHEN episode_account_id IS NOT NULL THEN 1 ELSE 0 END AS n FROM account_snapshot
  UNION ALL SELECT schema_name, CASE op WHEN 'I' THEN 1 WHEN 'D' THEN -1 ELSE 0 END FROM account_changes),
p AS (
  SELECT schema_name, 1 AS n FROM post_snapshot
  UNION ALL SELECT schema_name, CASE op WHEN 'I' THEN 1 WHEN 'D' THEN -1 ELSE 0 END FROM post_changes)
SELECT schema_name, 'EPISODE_ACCOUNT' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM a GROUP BY schema_name
UNION ALL SELECT schema_name, 'GL_POST', CAST(sum(n) AS BIGINT) FROM p GROUP BY schema_name
