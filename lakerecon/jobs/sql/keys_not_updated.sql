-- Added key occurrences whose key has no update row (NULL keys never match).
WITH added AS (SELECT schema_name, episode_account_id FROM account_snapshot
               UNION ALL SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'I')
SELECT a.schema_name, a.episode_account_id FROM added a
WHERE NOT EXISTS (SELECT 1 FROM account_changes u WHERE u.op = 'U' AND u.schema_name = a.schema_name
                  AND u.episode_account_id = a.episode_account_id)
