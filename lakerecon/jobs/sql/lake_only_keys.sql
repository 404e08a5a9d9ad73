-- Distinct replayed lake keys that the source does not hold.
WITH cur AS {{replay_current_rows}}
SELECT schema_name, episode_account_id, CAST(count(*) AS BIGINT) AS lake_rows FROM cur c
WHERE episode_account_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM account_source s WHERE c.schema_name = s.schema_name AND c.episode_account_id = s.episode_account_id)
GROUP BY ALL
