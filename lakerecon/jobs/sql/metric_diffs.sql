-- Lake and source metrics per pair with lake - source; no source data: source side NULL,
-- lake side zero (key columns NULL for unkeyed tables).
SELECT schema_name, table_name,
  CAST(COALESCE(snapshot_rows + inserts - deletes, 0) AS BIGINT) AS lake_rows,
  CAST(source_rows AS BIGINT) AS source_rows,
  CAST(snapshot_rows + inserts - deletes - source_rows AS BIGINT) AS row_diff,
  CAST(CASE WHEN is_keyed THEN COALESCE(lake_distinct, 0) END AS BIGINT) AS lake_distinct,
  CAST(source_distinct AS BIGINT) AS source_distinct,
  CAST(lake_distinct - source_distinct AS BIGINT) AS distinct_diff,
  CAST(CASE WHEN is_keyed THEN COALESCE(lake_key_sum, 0) END AS DECIMAL(38,0)) AS lake_key_sum,
  CAST(source_key_sum AS DECIMAL(38,0)) AS source_key_sum,
  CAST(lake_key_sum - source_key_sum AS DECIMAL(38,0)) AS key_sum_diff,
  source_data IS NULL AS source_missing
FROM {{_pair_metrics}}
