-- Loaded or inserted non-NULL keys never deleted, per schema.
SELECT schema_name, CAST(count(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS distinct_keys FROM (
  SELECT schema_name, episode_account_id AS k FROM account_snapshot
  UNION SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'I'
  EXCEPT SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'D'
  UNION SELECT schema_name, NULL FROM account_snapshot
  UNION SELECT schema_name, NULL FROM account_changes) GROUP BY schema_name
