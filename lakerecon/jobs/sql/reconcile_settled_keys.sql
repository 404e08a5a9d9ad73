-- Source and replayed lake rows of the accounts that no row shows as modified after 2020-06-01.
WITH cur AS ({{replay_current_rows}}),
late AS (
  SELECT schema_name, episode_account_id AS k FROM account_source WHERE last_modified > TIMESTAMP '2020-06-01'
  UNION SELECT schema_name, episode_account_id FROM account_snapshot WHERE last_modified > TIMESTAMP '2020-06-01'
  UNION SELECT schema_name, episode_account_id FROM account_changes
        WHERE last_modified > TIMESTAMP '2020-06-01' AND op IN ('I', 'U', 'D')),
s AS (SELECT t.schema_name, episode_account_id AS k FROM account_source t ANTI JOIN late ON t.schema_name = late.schema_name AND episode_account_id = k
      WHERE episode_account_id IS NOT NULL),
l AS (SELECT t.schema_name, episode_account_id AS k FROM cur t ANTI JOIN late ON t.schema_name = late.schema_name AND episode_account_id = k
      WHERE episode_account_id IS NOT NULL),
m AS (
  SELECT schema_name, 'row_count' AS check_name,
    (SELECT count(*) FROM l WHERE l.schema_name = t.schema_name)::DECIMAL(38,0) AS lake_value,
    (SELECT count(*) FROM s WHERE s.schema_name = t.schema_name)::DECIMAL(38,0) AS source_value FROM site_schemas t
  UNION ALL
  SELECT schema_name, 'distinct_keys', (SELECT count(DISTINCT k) FROM l WHERE l.schema_name = t.schema_name),
    (SELECT count(DISTINCT k) FROM s WHERE s.schema_name = t.schema_name) FROM site_schemas t
  UNION ALL
  SELECT schema_name, 'key_sum', COALESCE((SELECT sum(k::HUGEINT) FROM l WHERE l.schema_name = t.schema_name), 0),
    COALESCE((SELECT sum(k::HUGEINT) FROM s WHERE s.schema_name = t.schema_name), 0) FROM site_schemas t)
SELECT schema_name, check_name, lake_value, source_value, lake_value - source_value AS diff,
  CASE WHEN lake_value = source_value THEN 'OK' WHEN check_name = 'key_sum' THEN 'HIGH'
       WHEN abs(lake_value - source_value) <= 10 THEN 'LOW' WHEN abs(lake_value - source_value) <= 30 THEN 'MEDIUM' ELSE 'HIGH' END AS severity,
  (SELECT count(DISTINCT k) FROM late WHERE late.schema_name = m.schema_name) AS unsettled_keys
FROM m
