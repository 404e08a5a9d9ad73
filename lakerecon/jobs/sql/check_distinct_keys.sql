-- Distinct-key verdict for keyed tables with source data.
SELECT schema_name, table_name, CAST(lake_distinct AS BIGINT) AS lake_value, CAST(source_distinct AS BIGINT) AS source_value,
  CAST(lake_distinct - source_distinct AS BIGINT) AS diff,
  CASE WHEN lake_distinct = source_distinct THEN 'OK' WHEN abs(lake_distinct - source_distinct) <= 10 THEN 'LOW'
       WHEN abs(lake_distinct - source_distinct) <= 30 THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM {{_pair_metrics}} WHERE source_data IS NOT NULL AND is_keyed
