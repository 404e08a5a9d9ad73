-- I, U, D and other-flag change rows per table and schema.
SELECT schema_name, 'EPISODE_ACCOUNT' AS table_name,
  CAST(count(*) FILTER (WHERE op = 'I') AS BIGINT) AS inserts,
  CAST(count(*) FILTER (WHERE op = 'U') AS BIGINT) AS updates,
  CAST(count(*) FILTER (WHERE op = 'D') AS BIGINT) AS deletes,
  CAST(count(*) FILTER (WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')) AS BIGINT) AS other_flags
FROM account_changes GROUP BY schema_name
UNION ALL
SELECT schema_name, 'GL_POST',
  CAST(count(*) FILTER (WHERE op = 'I') AS BIGINT), CAST(count(*) FILTER (WHERE op = 'U') AS BIGINT),
  CAST(count(*) FILTER (WHERE op = 'D') AS BIGINT),
  CAST(count(*) FILTER (WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')) AS BIGINT)
FROM post_changes GROUP BY schema_name
