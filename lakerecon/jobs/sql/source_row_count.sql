-- Every source row per table and schema.
SELECT schema_name, 'EPISODE_ACCOUNT' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM account_source GROUP BY schema_name
UNION ALL
SELECT schema_name, 'GL_POST', CAST(count(*) AS BIGINT) FROM post_source GROUP BY schema_name
