-- Key-sum verdict for keyed tables with source data: any difference is HIGH.
SELECT schema_name, table_name, CAST(lake_key_sum AS DECIMAL(38,0)) AS lake_value,
  CAST(source_key_sum AS DECIMAL(38,0)) AS source_value, CAST(lake_key_sum - source_key_sum AS DECIMAL(38,0)) AS diff,
  CASE WHEN lake_key_sum = source_key_sum THEN 'OK' ELSE 'HIGH' END AS severity
FROM {{_pair_metrics}} WHERE source_data IS NOT NULL AND is_keyed
