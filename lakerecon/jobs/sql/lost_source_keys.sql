-- Distinct source keys with no replayed lake row.
WITH cur AS {{replay_current_rows}}
SELECT schema_name, episode_account_id, CAST(count(*) AS BIGINT) AS source_rows FROM account_source s
WHERE episode_account_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM cur c WHERE c.schema_name = s.schema_name AND c.episode_account_id = s.episode_account_id)
GROUP BY ALL
