-- Report rows per schema, check and severity, with the severity's rank.
SELECT schema_name, check_name, severity, CAST(count(*) AS BIGINT) AS checks,
  CAST(CASE severity WHEN 'OK' THEN 0 WHEN 'NO_KEY' THEN 1 WHEN 'LOW' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'HIGH' THEN 4
       WHEN 'ERROR' THEN 5 END AS INT) AS severity_rank
FROM {{reconcile_all_tables}} GROUP BY ALL
