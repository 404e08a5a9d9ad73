-- Distinct added keys EXCEPT distinct deleted keys (NULL counts as a value).
SELECT schema_name, episode_account_id FROM account_snapshot
UNION SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'I'
EXCEPT SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'D'
