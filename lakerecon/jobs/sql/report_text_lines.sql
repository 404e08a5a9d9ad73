-- Report rows (except ERROR) as comma-separated text report lines.
WITH r AS (SELECT *, COALESCE(key_column, '') AS k,
  CASE WHEN severity = 'OK' THEN '- OK -'
       ELSE '- !! EXCEPTION !! - ' || severity || ' ****EXCEPTION****'
            || CASE WHEN check_name = 'row_count' AND severity = 'LOW' THEN ' ' ELSE '' END END AS label
  FROM {{reconcile_all_tables}} WHERE severity <> 'ERROR')
SELECT schema_name, table_name, check_name,
  CASE
    WHEN check_name = 'row_count' THEN
      '**RowCount**,' || schema_name || ',' || table_name || ',,base+I-D=DL||DB,' || snapshot_rows || ',+' || inserts
      || ',-' || deletes || ',=' || CAST(lake_value AS BIGINT) || ',||,' || CAST(source_value AS BIGINT)
      || ', ' || chr(9) || chr(9) || ' >> ,,cnt_diff = ' || CAST(diff AS BIGINT) || label
    WHEN severity = 'NO_KEY' THEN
      CASE check_name WHEN 'distinct_keys' THEN '**DistinctKeyCount**,' ELSE '**sumKey**,' END
      || schema_name || ',' || table_name || ',' || k || ',DL||DB,,,,0,||,, ' || chr(9) || chr(9)
      || ' >> ,Warning: No PK detected0'
    ELSE
      CASE check_name WHEN 'distinct_keys' THEN '**DistinctKeyCount**,' ELSE '**sumKey**,' END
      || schema_name || ',' || table_name || ',' || k || ',DL||DB,,,,' || CAST(lake_value AS HUGEINT) || ',||,'
      || CAST(source_value AS HUGEINT) || ', ' || chr(9) || chr(9) || ' >> ,,'
      || CASE check_name WHEN 'distinct_keys' THEN 'dist_diff = ' ELSE 'sum_diff = ' END
      || CAST(diff AS HUGEINT) || label
  END AS line
FROM r
