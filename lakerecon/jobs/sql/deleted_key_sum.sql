-- Delete rows and the exact sum of their keys per schema.
SELECT schema_name, CAST(count(*) FILTER (WHERE op = 'D') AS BIGINT) AS delete_rows,
  CAST(COALESCE(sum(episode_account_id::HUGEINT) FILTER (WHERE op = 'D'), 0) AS DECIMAL(38,0)) AS deleted_key_sum
FROM account_changes GROUP BY schema_name
