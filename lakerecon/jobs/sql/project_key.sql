-- Key of every full-load row.
SELECT schema_name, episode_account_id FROM account_snapshot
