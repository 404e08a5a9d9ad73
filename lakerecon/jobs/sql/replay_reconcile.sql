-- Source aggregates against the same aggregates over the replayed current rows.
WITH cur AS {{replay_current_rows}},
m AS (SELECT s.schema_name,
  (SELECT count(*) FROM cur c WHERE c.schema_name = s.schema_name) AS lr,
  (SELECT count(DISTINCT episode_account_id) FROM cur c WHERE c.schema_name = s.schema_name) AS ld,
  COALESCE((SELECT sum(episode_account_id::HUGEINT) FROM cur c WHERE c.schema_name = s.schema_name), 0) AS ls,
  (SELECT count(*) FROM account_source c WHERE c.schema_name = s.schema_name) AS sr,
  (SELECT count(DISTINCT episode_account_id) FROM account_source c WHERE c.schema_name = s.schema_name) AS sd,
  COALESCE((SELECT sum(episode_account_id::HUGEINT) FROM account_source c WHERE c.schema_name = s.schema_name), 0) AS ss
  FROM site_schemas s),
r AS (SELECT schema_name, 'row_count' AS check_name, lr AS l, sr AS s FROM m
      UNION ALL SELECT schema_name, 'distinct_keys', ld, sd FROM m
      UNION ALL SELECT schema_name, 'key_sum', ls, ss FROM m)
SELECT schema_name, 'EPISODE_ACCOUNT' AS table_name, check_name, CAST(l AS DECIMAL(38,0)) AS lake_value,
  CAST(s AS DECIMAL(38,0)) AS source_value, CAST(l - s AS DECIMAL(38,0)) AS diff,
  CASE WHEN l = s THEN 'OK' WHEN check_name = 'key_sum' THEN 'HIGH' WHEN abs(l - s) <= 10 THEN 'LOW'
       WHEN abs(l - s) <= 30 THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM r
