-- NO_KEY rows for the two key checks of unkeyed tables with source data.
SELECT s.schema_name, c.table_name, c.key_column, x.check_name, CAST(NULL AS DECIMAL(38,0)) AS lake_value,
  CAST(NULL AS DECIMAL(38,0)) AS source_value, CAST(NULL AS DECIMAL(38,0)) AS diff, 'NO_KEY' AS severity
FROM site_schemas s CROSS JOIN table_catalog c CROSS JOIN (VALUES ('distinct_keys'), ('key_sum')) x(check_name)
WHERE c.source_data IS NOT NULL AND NOT COALESCE(c.keyed, strpos(c.key_column, '_ID') > 0, false)
