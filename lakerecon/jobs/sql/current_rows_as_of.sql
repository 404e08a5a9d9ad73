-- Replay of the full load with change files written at or before 2019-01-01 00:00:00.
WITH ch AS (SELECT * FROM account_changes
            WHERE strptime(replace(split_part(file_name, '.', 1), '-', ''), '%Y%m%d%H%M%S%g') <= TIMESTAMP '2019-01-01 00:00:00'),
v AS (SELECT * FROM ch WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, episode_account_id
    ORDER BY file_name DESC, line_no DESC, op DESC,
      episode_no DESC NULLS LAST, patient_id DESC NULLS LAST, debtor_type DESC NULLS LAST,
      account_status DESC NULLS LAST, total_charges DESC NULLS LAST, balance DESC NULLS LAST,
      admitted_at DESC NULLS LAST, last_modified DESC NULLS LAST, remarks DESC NULLS LAST) AS rn FROM v) WHERE rn = 1)
SELECT schema_name, episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges, balance,
  admitted_at, last_modified, remarks
FROM account_snapshot s
WHERE episode_account_id IS NULL OR NOT EXISTS
  (SELECT 1 FROM last l WHERE l.schema_name = s.schema_name AND l.episode_account_id = s.episode_account_id)
UNION ALL
SELECT schema_name, episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges, balance,
  admitted_at, last_modified, remarks FROM last WHERE op <> 'D'
UNION ALL
SELECT schema_name, episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges, balance,
  admitted_at, last_modified, remarks
FROM (SELECT DISTINCT * FROM ch WHERE op = 'I' AND episode_account_id IS NULL)
