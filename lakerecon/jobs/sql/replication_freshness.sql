-- Newest source and lake change times, last change file, and usable changes newer than the source.
WITH src AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, max(last_modified) AS sl FROM account_source GROUP BY ALL
  UNION ALL SELECT 'GL_POST', schema_name, max(modified_at) FROM post_source GROUP BY ALL),
ch AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, op, file_name, last_modified AS m FROM account_changes
  UNION ALL SELECT 'GL_POST', schema_name, op, file_name, modified_at FROM post_changes),
chg AS (SELECT table_name, schema_name, max(m) FILTER (WHERE op IN ('I', 'U', 'D')) AS ll, max(file_name) AS lf
        FROM ch GROUP BY ALL),
k AS (SELECT table_name, schema_name FROM src UNION SELECT table_name, schema_name FROM chg)
SELECT k.table_name, k.schema_name, s.sl AS source_latest, c.ll AS lake_latest, c.lf AS last_file,
  CAST((SELECT count(*) FROM ch x WHERE x.table_name = k.table_name AND x.schema_name = k.schema_name
        AND x.op IN ('I', 'U', 'D') AND x.m > s.sl) AS BIGINT) AS changes_after_source
FROM k LEFT JOIN src s USING (table_name, schema_name) LEFT JOIN chg c USING (table_name, schema_name)
