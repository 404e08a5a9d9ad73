-- Lake-side metric terms per table and schema present in the full load or the changes.
WITH present AS (
  SELECT DISTINCT 'EPISODE_ACCOUNT' AS table_name, schema_name FROM account_snapshot
  UNION SELECT 'EPISODE_ACCOUNT', schema_name FROM account_changes
  UNION SELECT 'GL_POST', schema_name FROM post_snapshot
  UNION SELECT 'GL_POST', schema_name FROM post_changes)
SELECT p.schema_name, p.table_name, CAST(m.snapshot_rows AS BIGINT) AS snapshot_rows, CAST(m.inserts AS BIGINT) AS inserts,
  CAST(m.deletes AS BIGINT) AS deletes, CAST(m.snapshot_rows + m.inserts - m.deletes AS BIGINT) AS row_count,
  CAST(m.lake_distinct AS BIGINT) AS distinct_keys, CAST(m.lake_key_sum AS DECIMAL(38,0)) AS key_sum
FROM present p JOIN {{_pair_metrics}} m USING (schema_name, table_name)
