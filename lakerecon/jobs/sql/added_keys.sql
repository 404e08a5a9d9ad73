-- Every full-load key and every inserted key, with origin.
SELECT schema_name, episode_account_id, 'load' AS origin FROM account_snapshot
UNION ALL SELECT schema_name, episode_account_id, 'insert' FROM account_changes WHERE op = 'I'
