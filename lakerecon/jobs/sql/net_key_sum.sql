-- Added keys never updated, plus each updated key once, minus every deleted key, per schema.
WITH added AS (SELECT schema_name, episode_account_id AS k FROM account_snapshot
               UNION ALL SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'I'),
terms AS (
  SELECT schema_name, k::HUGEINT AS v FROM added a WHERE k IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM account_changes u WHERE u.op = 'U' AND u.schema_name = a.schema_name AND u.episode_account_id = a.k)
  UNION ALL SELECT DISTINCT schema_name, episode_account_id::HUGEINT FROM account_changes WHERE op = 'U' AND episode_account_id IS NOT NULL
  UNION ALL SELECT schema_name, -episode_account_id::HUGEINT FROM account_changes WHERE op = 'D' AND episode_account_id IS NOT NULL
  UNION ALL SELECT schema_name, 0 FROM account_snapshot
  UNION ALL SELECT schema_name, 0 FROM account_changes)
SELECT schema_name, CAST(sum(v) AS DECIMAL(38,0)) AS key_sum FROM terms GROUP BY schema_name
