-- Keys whose history the counting formulas misread.
WITH r AS (
  SELECT schema_name, episode_account_id AS k, 1 AS b, 0 AS i, 0 AS u, 0 AS d FROM account_snapshot WHERE episode_account_id IS NOT NULL
  UNION ALL
  SELECT schema_name, episode_account_id, 0, CAST(op = 'I' AS INT), CAST(op = 'U' AS INT), CAST(op = 'D' AS INT)
  FROM account_changes WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL),
g AS (SELECT schema_name, k, sum(b) AS b, sum(i) AS i, sum(u) AS u, sum(d) AS d FROM r GROUP BY ALL),
re AS (SELECT DISTINCT x.schema_name, x.episode_account_id AS k FROM account_changes x JOIN account_changes y
       ON x.schema_name = y.schema_name AND x.episode_account_id = y.episode_account_id
       WHERE x.op = 'I' AND y.op = 'D' AND (x.file_name > y.file_name OR (x.file_name = y.file_name AND x.line_no > y.line_no))),
a AS (
  SELECT schema_name, k, 'orphan_update' AS anomaly FROM g WHERE u > 0 AND b + i = 0
  UNION ALL SELECT schema_name, k, 'orphan_delete' FROM g WHERE d > 0 AND b + i = 0
  UNION ALL SELECT schema_name, k, 'repeated_delete' FROM g WHERE d > 1
  UNION ALL SELECT schema_name, k, 'added_twice' FROM g WHERE b + i > 1
  UNION ALL SELECT schema_name, k, 'reinserted' FROM re)
SELECT a.schema_name, a.k AS episode_account_id, a.anomaly, CAST(g.b AS BIGINT) AS b, CAST(g.i AS BIGINT) AS i,
  CAST(g.u AS BIGINT) AS u, CAST(g.d AS BIGINT) AS d
FROM a JOIN g USING (schema_name, k)
