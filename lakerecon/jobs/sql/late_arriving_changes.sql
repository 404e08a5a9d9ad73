-- Usable change rows written more than a day after the change.
WITH r AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, file_name, line_no, op, last_modified AS modified FROM account_changes
  UNION ALL SELECT 'GL_POST', schema_name, file_name, line_no, op, modified_at FROM post_changes),
t AS (SELECT *, CAST(strptime(replace(split_part(file_name, '.', 1), '-', ''), '%Y%m%d%H%M%S%g') AS TIMESTAMP) AS file_time
      FROM r WHERE op IN ('I', 'U', 'D'))
SELECT table_name, schema_name, file_name, line_no, op, modified, file_time,
  CAST(floor((epoch_us(file_time) - epoch_us(modified)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM t WHERE epoch_us(file_time) - epoch_us(modified) > 86400000000
