-- Source rows, distinct non-NULL keys and exact key sum per schema of the account table.
SELECT schema_name, 'EPISODE_ACCOUNT' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT episode_account_id) AS BIGINT) AS distinct_keys,
  CAST(COALESCE(sum(episode_account_id::HUGEINT), 0) AS DECIMAL(38,0)) AS key_sum
FROM account_source GROUP BY schema_name
