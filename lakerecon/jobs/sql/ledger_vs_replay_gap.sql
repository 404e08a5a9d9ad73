-- Ledger lake metrics against aggregates over the replayed current rows, per schema.
WITH cur AS {{replay_current_rows}},
led AS (SELECT * FROM {{lake_key_metrics}} WHERE table_name = 'EPISODE_ACCOUNT'),
rep AS (SELECT schema_name, count(*) AS rr, count(DISTINCT episode_account_id) AS rd,
        COALESCE(sum(episode_account_id::HUGEINT), 0) AS rs FROM cur GROUP BY schema_name)
SELECT l.schema_name, l.row_count AS ledger_rows, CAST(COALESCE(rr, 0) AS BIGINT) AS replay_rows,
  CAST(l.row_count - COALESCE(rr, 0) AS BIGINT) AS rows_gap,
  l.distinct_keys AS ledger_distinct, CAST(COALESCE(rd, 0) AS BIGINT) AS replay_distinct,
  CAST(l.distinct_keys - COALESCE(rd, 0) AS BIGINT) AS distinct_gap,
  l.key_sum AS ledger_key_sum, CAST(COALESCE(rs, 0) AS DECIMAL(38,0)) AS replay_key_sum,
  CAST(l.key_sum - COALESCE(rs, 0) AS DECIMAL(38,0)) AS key_sum_gap
FROM led l LEFT JOIN rep USING (schema_name)
