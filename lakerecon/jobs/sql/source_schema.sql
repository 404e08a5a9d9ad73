-- Source columns other than schema_name, in order, with Spark type names.
SELECT t.table_name, CAST(row_number() OVER (PARTITION BY t.table_name ORDER BY c.ordinal_position) AS INT) AS position,
  c.column_name,
  CASE WHEN c.data_type = 'BIGINT' THEN 'bigint' WHEN c.data_type = 'INTEGER' THEN 'int'
       WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
       WHEN c.data_type = 'BOOLEAN' THEN 'boolean' WHEN c.data_type = 'DOUBLE' THEN 'double'
       WHEN c.data_type = 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type
FROM table_catalog t JOIN information_schema.columns c ON c.table_name = t.source_data
WHERE c.column_name <> 'schema_name'
