-- The report with the key-sum check graded by the pair's count checks.
WITH r AS {{reconcile_all_tables}},
sev AS (SELECT schema_name, table_name,
  max(severity) FILTER (WHERE check_name = 'row_count') AS rs,
  max(severity) FILTER (WHERE check_name = 'distinct_keys') AS ds
  FROM r GROUP BY ALL)
SELECT r.schema_name, r.table_name, r.key_column, r.check_name, r.snapshot_rows, r.inserts, r.deletes, r.lake_value,
  r.source_value, r.diff,
  CASE WHEN r.check_name = 'key_sum' AND r.severity = 'HIGH' THEN
    CASE WHEN 'LOW' IN (sev.rs, sev.ds) THEN 'LOW' WHEN 'MEDIUM' IN (sev.rs, sev.ds) THEN 'MEDIUM' ELSE 'HIGH' END
    ELSE r.severity END AS severity,
  r.detail
FROM r JOIN sev USING (schema_name, table_name)
