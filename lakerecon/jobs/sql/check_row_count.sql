-- Row-count verdict for every pair with source data.
SELECT schema_name, table_name, CAST(snapshot_rows AS BIGINT) AS snapshot_rows, CAST(inserts AS BIGINT) AS inserts,
  CAST(deletes AS BIGINT) AS deletes, CAST(snapshot_rows + inserts - deletes AS BIGINT) AS lake_value,
  CAST(source_rows AS BIGINT) AS source_value, CAST(snapshot_rows + inserts - deletes - source_rows AS BIGINT) AS diff,
  CASE WHEN snapshot_rows + inserts - deletes = source_rows THEN 'OK'
       WHEN abs(snapshot_rows + inserts - deletes - source_rows) <= 10 THEN 'LOW'
       WHEN abs(snapshot_rows + inserts - deletes - source_rows) <= 30 THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM {{_pair_metrics}} WHERE source_data IS NOT NULL
