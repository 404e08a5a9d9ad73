-- Top ten keys by usable change rows per schema; ties by smaller key.
WITH c AS (SELECT schema_name, episode_account_id, count(*) AS changes FROM account_changes
           WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY schema_name ORDER BY changes DESC, episode_account_id) AS rank FROM c)
SELECT schema_name, CAST(rank AS INT) AS rank, episode_account_id, CAST(changes AS BIGINT) AS changes FROM r WHERE rank <= 10
