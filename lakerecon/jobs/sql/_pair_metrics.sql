-- Lake and source metrics of every site schema x catalog table, by set algebra; NULL where
-- the catalog names no data for the table.
WITH cat AS (
  SELECT table_name, key_column, source_data,
         COALESCE(keyed, strpos(key_column, '_ID') > 0, false) AS is_keyed
  FROM table_catalog),
a_snap AS (SELECT schema_name, episode_account_id AS k FROM account_snapshot),
a_ins AS (SELECT schema_name, episode_account_id AS k FROM account_changes WHERE op = 'I'),
a_upd AS (SELECT schema_name, episode_account_id AS k FROM account_changes WHERE op = 'U'),
a_del AS (SELECT schema_name, episode_account_id AS k FROM account_changes WHERE op = 'D'),
a_added AS (SELECT * FROM a_snap UNION ALL SELECT * FROM a_ins),
acc AS (
  SELECT s.schema_name,
    (SELECT count(k) FROM a_snap x WHERE x.schema_name = s.schema_name) AS snapshot_rows,
    (SELECT count(*) FROM a_ins x WHERE x.schema_name = s.schema_name) AS inserts,
    (SELECT count(*) FROM a_del x WHERE x.schema_name = s.schema_name) AS deletes,
    (SELECT count(*) FROM (SELECT k FROM a_added x WHERE x.schema_name = s.schema_name AND k IS NOT NULL
                            EXCEPT SELECT k FROM a_del x WHERE x.schema_name = s.schema_name)) AS lake_distinct,
    COALESCE((SELECT sum(k::HUGEINT) FROM a_added x WHERE x.schema_name = s.schema_name AND NOT EXISTS
               (SELECT 1 FROM a_upd u WHERE u.schema_name = x.schema_name AND u.k = x.k)), 0)
      + COALESCE((SELECT sum(DISTINCT k::HUGEINT) FROM a_upd x WHERE x.schema_name = s.schema_name), 0)
      - COALESCE((SELECT sum(k::HUGEINT) FROM a_del x WHERE x.schema_name = s.schema_name), 0) AS lake_key_sum,
    (SELECT count(*) FROM account_source x WHERE x.schema_name = s.schema_name) AS source_rows,
    (SELECT count(DISTINCT episode_account_id) FROM account_source x WHERE x.schema_name = s.schema_name) AS source_distinct,
    COALESCE((SELECT sum(episode_account_id::HUGEINT) FROM account_source x WHERE x.schema_name = s.schema_name), 0) AS source_key_sum
  FROM site_schemas s),
post AS (
  SELECT s.schema_name,
    (SELECT count(*) FROM post_snapshot x WHERE x.schema_name = s.schema_name) AS snapshot_rows,
    (SELECT count(*) FROM post_changes x WHERE x.schema_name = s.schema_name AND op = 'I') AS inserts,
    (SELECT count(*) FROM post_changes x WHERE x.schema_name = s.schema_name AND op = 'D') AS deletes,
    (SELECT count(*) FROM post_source x WHERE x.schema_name = s.schema_name) AS source_rows
  FROM site_schemas s)
SELECT s.schema_name, c.table_name, c.key_column, c.source_data, c.is_keyed,
  CASE c.source_data WHEN 'account_source' THEN a.snapshot_rows WHEN 'post_source' THEN p.snapshot_rows END AS snapshot_rows,
  CASE c.source_data WHEN 'account_source' THEN a.inserts WHEN 'post_source' THEN p.inserts END AS inserts,
  CASE c.source_data WHEN 'account_source' THEN a.deletes WHEN 'post_source' THEN p.deletes END AS deletes,
  CASE c.source_data WHEN 'account_source' THEN a.source_rows WHEN 'post_source' THEN p.source_rows END AS source_rows,
  CASE WHEN c.source_data = 'account_source' AND c.is_keyed THEN a.lake_distinct END AS lake_distinct,
  CASE WHEN c.source_data = 'account_source' AND c.is_keyed THEN a.source_distinct END AS source_distinct,
  CASE WHEN c.source_data = 'account_source' AND c.is_keyed THEN a.lake_key_sum END AS lake_key_sum,
  CASE WHEN c.source_data = 'account_source' AND c.is_keyed THEN a.source_key_sum END AS source_key_sum
FROM site_schemas s CROSS JOIN cat c JOIN acc a USING (schema_name) JOIN post p USING (schema_name)
