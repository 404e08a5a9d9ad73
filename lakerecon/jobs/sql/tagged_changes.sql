-- Usable change rows with their file timestamp.
SELECT schema_name, episode_account_id, op,
  replace(split_part(file_name, '.', 1), '-', '') AS file_ts, line_no
FROM account_changes WHERE op IN ('I', 'U', 'D')
