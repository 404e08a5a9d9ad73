-- One row per schema and distinct key of update rows.
SELECT DISTINCT schema_name, episode_account_id FROM account_changes WHERE op = 'U'
