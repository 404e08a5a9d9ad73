-- The replication report computed with set algebra, independently of the per-key ledger:
-- lake row count = full load (keyed: non-NULL keys) + I - D; distinct keys = (loaded or
-- inserted keys) EXCEPT deleted keys; key sum = added keys never updated + each updated key
-- once - every deleted key. Source: all rows, distinct non-NULL keys, sum of keys.
WITH cat AS (
  SELECT table_name, key_column, source_data,
         COALESCE(keyed, COALESCE(strpos(key_column, '_ID') > 0, false)) AS is_keyed
  FROM table_catalog),
pairs AS (SELECT s.schema_name, c.table_name, c.key_column, c.source_data, c.is_keyed
          FROM site_schemas s CROSS JOIN cat c),
a_snap AS (SELECT schema_name, episode_account_id AS k FROM account_snapshot),
a_ins AS (SELECT schema_name, episode_account_id AS k FROM account_changes WHERE op = 'I'),
a_upd AS (SELECT schema_name, episode_account_id AS k FROM account_changes WHERE op = 'U'),
a_del AS (SELECT schema_name, episode_account_id AS k FROM account_changes WHERE op = 'D'),
a_added AS (SELECT * FROM a_snap UNION ALL SELECT * FROM a_ins),
a_lake AS (
  SELECT s.schema_name,
    (SELECT count(k) FROM a_snap x WHERE x.schema_name = s.schema_name) AS snapshot_rows,
    (SELECT count(*) FROM a_ins x WHERE x.schema_name = s.schema_name) AS inserts,
    (SELECT count(*) FROM a_del x WHERE x.schema_name = s.schema_name) AS deletes,
    (SELECT count(*) FROM (SELECT k FROM a_added x WHERE x.schema_name = s.schema_name AND k IS NOT NULL
                            EXCEPT SELECT k FROM a_del x WHERE x.schema_name = s.schema_name)) AS distinct_keys,
    COALESCE((SELECT sum(k::HUGEINT) FROM a_added x WHERE x.schema_name = s.schema_name AND NOT EXISTS
               (SELECT 1 FROM a_upd u WHERE u.schema_name = x.schema_name AND u.k = x.k)), 0)
      + COALESCE((SELECT sum(DISTINCT k::HUGEINT) FROM a_upd x WHERE x.schema_name = s.schema_name), 0)
      - COALESCE((SELECT sum(k::HUGEINT) FROM a_del x WHERE x.schema_name = s.schema_name), 0) AS key_sum
  FROM site_schemas s),
a_src AS (
  SELECT s.schema_name,
    (SELECT count(*) FROM account_source x WHERE x.schema_name = s.schema_name) AS rows_,
    (SELECT count(DISTINCT episode_account_id) FROM account_source x WHERE x.schema_name = s.schema_name) AS distinct_keys,
    COALESCE((SELECT sum(episode_account_id::HUGEINT) FROM account_source x WHERE x.schema_name = s.schema_name), 0) AS key_sum
  FROM site_schemas s),
p_lake AS (
  SELECT s.schema_name,
    (SELECT count(*) FROM post_snapshot x WHERE x.schema_name = s.schema_name) AS snapshot_rows,
    (SELECT count(*) FROM post_changes x WHERE x.schema_name = s.schema_name AND op = 'I') AS inserts,
    (SELECT count(*) FROM post_changes x WHERE x.schema_name = s.schema_name AND op = 'D') AS deletes
  FROM site_schemas s),
p_src AS (
  SELECT s.schema_name, (SELECT count(*) FROM post_source x WHERE x.schema_name = s.schema_name) AS rows_
  FROM site_schemas s),
m AS (
  SELECT p.*,
    CASE p.source_data WHEN 'account_source' THEN al.snapshot_rows WHEN 'post_source' THEN pl.snapshot_rows END AS snapshot_rows,
    CASE p.source_data WHEN 'account_source' THEN al.inserts WHEN 'post_source' THEN pl.inserts END AS inserts,
    CASE p.source_data WHEN 'account_source' THEN al.deletes WHEN 'post_source' THEN pl.deletes END AS deletes,
    CASE p.source_data WHEN 'account_source' THEN asr.rows_ WHEN 'post_source' THEN ps.rows_ END AS source_rows,
    al.distinct_keys AS lake_distinct, asr.distinct_keys AS source_distinct,
    al.key_sum AS lake_key_sum, asr.key_sum AS source_key_sum
  FROM pairs p
  JOIN a_lake al USING (schema_name) JOIN a_src asr USING (schema_name)
  JOIN p_lake pl USING (schema_name) JOIN p_src ps USING (schema_name)),
r AS (
  SELECT schema_name, table_name, key_column, 'row_count' AS check_name,
    snapshot_rows, inserts, deletes,
    snapshot_rows + inserts - deletes AS lake_value, source_rows AS source_value,
    snapshot_rows + inserts - deletes - source_rows AS diff, source_data
  FROM m
  UNION ALL
  SELECT schema_name, table_name, key_column, 'distinct_keys', NULL, NULL, NULL,
    CASE WHEN is_keyed THEN lake_distinct END, CASE WHEN is_keyed THEN source_distinct END,
    CASE WHEN is_keyed THEN lake_distinct - source_distinct END, source_data
  FROM m
  UNION ALL
  SELECT schema_name, table_name, key_column, 'key_sum', NULL, NULL, NULL,
    CASE WHEN is_keyed THEN lake_key_sum END, CASE WHEN is_keyed THEN source_key_sum END,
    CASE WHEN is_keyed THEN lake_key_sum - source_key_sum END, source_data
  FROM m)
SELECT schema_name, table_name, key_column, check_name,
  CAST(CASE WHEN source_data IS NOT NULL THEN snapshot_rows END AS BIGINT) AS snapshot_rows,
  CAST(CASE WHEN source_data IS NOT NULL THEN inserts END AS BIGINT) AS inserts,
  CAST(CASE WHEN source_data IS NOT NULL THEN deletes END AS BIGINT) AS deletes,
  CAST(CASE WHEN source_data IS NOT NULL THEN lake_value END AS DECIMAL(38,0)) AS lake_value,
  CAST(CASE WHEN source_data IS NOT NULL THEN source_value END AS DECIMAL(38,0)) AS source_value,
  CAST(CASE WHEN source_data IS NOT NULL THEN diff END AS DECIMAL(38,0)) AS diff,
  CASE
    WHEN source_data IS NULL THEN 'ERROR'
    WHEN diff IS NULL THEN 'NO_KEY'
    WHEN diff = 0 THEN 'OK'
    WHEN check_name = 'key_sum' THEN 'HIGH'
    WHEN abs(diff) <= 10 THEN 'LOW'
    WHEN abs(diff) <= 30 THEN 'MEDIUM'
    ELSE 'HIGH' END AS severity,
  CASE
    WHEN source_data IS NULL THEN 'no source data'
    WHEN diff IS NULL THEN 'no usable key' END AS detail
FROM r
