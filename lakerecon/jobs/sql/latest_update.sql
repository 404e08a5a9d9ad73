-- Last update row per schema and key in file order; rows at one position ordered by the
-- carried columns, NULL lowest, greatest wins.
WITH v AS (SELECT * FROM account_changes WHERE op = 'U' AND episode_account_id IS NOT NULL)
SELECT schema_name, episode_account_id, file_name, line_no, account_status, balance, last_modified FROM (
  SELECT *, row_number() OVER (PARTITION BY schema_name, episode_account_id
    ORDER BY file_name DESC, line_no DESC, account_status DESC NULLS LAST, balance DESC NULLS LAST,
             last_modified DESC NULLS LAST) AS rn
  FROM v) WHERE rn = 1
