-- Per schema and block of a million key values where source and replayed lake differ.
WITH cur AS {{replay_current_rows}},
r AS (SELECT schema_name, episode_account_id AS k, 1 AS s, 0 AS l FROM account_source WHERE episode_account_id IS NOT NULL
      UNION ALL SELECT schema_name, episode_account_id, 0, 1 FROM cur WHERE episode_account_id IS NOT NULL)
SELECT schema_name, CAST(floor(k / 1000000) AS BIGINT) AS bucket, CAST(sum(s) AS BIGINT) AS source_rows,
  CAST(sum(l) AS BIGINT) AS lake_rows, CAST(COALESCE(sum(k::HUGEINT * s), 0) AS DECIMAL(38,0)) AS source_key_sum,
  CAST(COALESCE(sum(k::HUGEINT * l), 0) AS DECIMAL(38,0)) AS lake_key_sum
FROM r GROUP BY ALL HAVING sum(s) <> sum(l) OR sum(k::HUGEINT * s) <> sum(k::HUGEINT * l)
