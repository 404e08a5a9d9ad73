-- Full-load rows of the posting table per schema.
SELECT schema_name, CAST(count(*) AS BIGINT) AS row_count FROM post_snapshot GROUP BY schema_name
