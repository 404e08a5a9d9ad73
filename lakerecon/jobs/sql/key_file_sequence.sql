-- Usable changes per schema, key and file, numbered by line_no (then flag).
SELECT schema_name, episode_account_id, file_name, line_no, op,
  CAST(row_number() OVER (PARTITION BY schema_name, episode_account_id, file_name ORDER BY line_no, op) AS BIGINT) AS seq_in_file,
  CAST(count(*) OVER (PARTITION BY schema_name, episode_account_id, file_name) AS BIGINT) AS changes_in_file
FROM account_changes WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL
