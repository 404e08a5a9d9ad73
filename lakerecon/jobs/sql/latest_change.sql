-- Last usable change per schema and key in file order, with the key's number of changes;
-- rows at one position ordered by flag then change time, NULL lowest, greatest wins.
WITH v AS (SELECT * FROM account_changes WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL)
SELECT schema_name, episode_account_id, op, file_name, line_no, last_modified, total_changes FROM (
  SELECT *, row_number() OVER (PARTITION BY schema_name, episode_account_id
                               ORDER BY file_name DESC, line_no DESC, op DESC, last_modified DESC NULLS LAST) AS rn,
    CAST(count(*) OVER (PARTITION BY schema_name, episode_account_id) AS BIGINT) AS total_changes
  FROM v) WHERE rn = 1
