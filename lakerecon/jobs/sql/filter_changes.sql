-- Update rows, matched exactly.
SELECT schema_name, file_name, line_no, op, episode_account_id FROM account_changes WHERE op = 'U'
