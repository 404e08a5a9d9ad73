-- Every site schema x catalog table with key column, keyed flag and source presence.
SELECT s.schema_name, c.table_name, c.key_column, COALESCE(c.keyed, strpos(c.key_column, '_ID') > 0, false) AS keyed,
  c.source_data IS NOT NULL AS has_source
FROM site_schemas s CROSS JOIN table_catalog c
