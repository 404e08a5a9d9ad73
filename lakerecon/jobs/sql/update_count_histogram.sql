-- Keys per schema and number of update rows.
WITH c AS (SELECT schema_name, episode_account_id, count(*) AS updates FROM account_changes
           WHERE op = 'U' AND episode_account_id IS NOT NULL GROUP BY ALL)
SELECT schema_name, CAST(updates AS BIGINT) AS updates, CAST(count(*) AS BIGINT) AS keys FROM c GROUP BY ALL
