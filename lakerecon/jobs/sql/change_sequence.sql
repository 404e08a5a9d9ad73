-- Every change row numbered per schema in (file_name, line_no) order; rows at one position
-- ordered by flag then key, NULL first.
SELECT schema_name,
  CAST(row_number() OVER (PARTITION BY schema_name ORDER BY file_name, line_no, op NULLS FIRST,
                          episode_account_id NULLS FIRST) AS BIGINT) AS seq,
  file_name, line_no, op, episode_account_id
FROM account_changes
