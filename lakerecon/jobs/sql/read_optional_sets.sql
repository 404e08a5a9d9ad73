-- Per pair: file and row counts of the full-load and change sets (0 when missing).
WITH s AS (
  SELECT 'account_snapshot' AS t, schema_name, count(DISTINCT file_name) AS files, count(*) AS rows_ FROM account_snapshot GROUP BY ALL
  UNION ALL SELECT 'post_snapshot', schema_name, count(DISTINCT file_name), count(*) FROM post_snapshot GROUP BY ALL
  UNION ALL SELECT 'account_changes', schema_name, count(DISTINCT file_name), count(*) FROM account_changes GROUP BY ALL
  UNION ALL SELECT 'post_changes', schema_name, count(DISTINCT file_name), count(*) FROM post_changes GROUP BY ALL)
SELECT ss.schema_name, c.table_name, c.source_data IS NOT NULL AS has_source,
  CAST(COALESCE(b.files, 0) AS BIGINT) AS snapshot_files, CAST(COALESCE(b.rows_, 0) AS BIGINT) AS snapshot_rows,
  CAST(COALESCE(x.files, 0) AS BIGINT) AS change_files, CAST(COALESCE(x.rows_, 0) AS BIGINT) AS change_rows
FROM site_schemas ss CROSS JOIN table_catalog c
LEFT JOIN s b ON b.t = c.snapshot_data AND b.schema_name = ss.schema_name
LEFT JOIN s x ON x.t = c.change_data AND x.schema_name = ss.schema_name
