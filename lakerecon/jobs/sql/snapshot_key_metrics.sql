-- Full-load key count, distinct keys and key sum per schema.
SELECT schema_name, CAST(count(episode_account_id) AS BIGINT) AS key_count,
  CAST(count(DISTINCT episode_account_id) AS BIGINT) AS distinct_keys,
  CAST(COALESCE(sum(episode_account_id::HUGEINT), 0) AS DECIMAL(38,0)) AS key_sum
FROM account_snapshot GROUP BY schema_name
