-- Keys whose last usable change in file order has an older change time than their newest change.
WITH v AS (SELECT * FROM account_changes WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, episode_account_id
        ORDER BY file_name DESC, line_no DESC, op DESC, last_modified DESC NULLS LAST) AS rn FROM v) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, episode_account_id
        ORDER BY last_modified DESC NULLS LAST, file_name DESC, line_no DESC, op DESC) AS rn FROM v) WHERE rn = 1)
SELECT f.schema_name, f.episode_account_id,
  f.file_name AS file_last_file, f.line_no AS file_last_line, f.op AS file_last_op, f.last_modified AS file_last_modified,
  t.file_name AS time_last_file, t.line_no AS time_last_line, t.op AS time_last_op, t.last_modified AS time_last_modified
FROM f JOIN t USING (schema_name, episode_account_id)
WHERE t.last_modified > f.last_modified
