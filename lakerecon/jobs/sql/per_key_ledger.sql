-- Full-load, insert, update and delete rows per schema and non-NULL key.
WITH r AS (
  SELECT schema_name, episode_account_id, 1 AS b, 0 AS i, 0 AS u, 0 AS d FROM account_snapshot
  UNION ALL
  SELECT schema_name, episode_account_id, 0, CAST(op = 'I' AS INT), CAST(op = 'U' AS INT), CAST(op = 'D' AS INT)
  FROM account_changes WHERE op IN ('I', 'U', 'D'))
SELECT schema_name, episode_account_id, CAST(sum(b) AS BIGINT) AS b, CAST(sum(i) AS BIGINT) AS i,
  CAST(sum(u) AS BIGINT) AS u, CAST(sum(d) AS BIGINT) AS d
FROM r WHERE episode_account_id IS NOT NULL GROUP BY schema_name, episode_account_id
