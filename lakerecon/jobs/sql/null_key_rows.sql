-- Rows with a NULL key per side, schema and (for changes) raw flag.
SELECT 'source' AS side, schema_name, CAST(NULL AS VARCHAR) AS op, CAST(count(*) AS BIGINT) AS null_key_rows
FROM account_source WHERE episode_account_id IS NULL GROUP BY ALL
UNION ALL SELECT 'snapshot', schema_name, NULL, count(*) FROM account_snapshot WHERE episode_account_id IS NULL GROUP BY ALL
UNION ALL SELECT 'changes', schema_name, op, count(*) FROM account_changes WHERE episode_account_id IS NULL GROUP BY ALL
