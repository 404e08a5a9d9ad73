-- Versions of each account: the full-load rows, then what each change file left of the account. A
-- version ends at the time of the account's next change file.
WITH v AS (
  SELECT * EXCLUDE (rn), strptime(replace(split_part(file_name, '.', 1), '-', ''), '%Y%m%d%H%M%S%g')::TIMESTAMP AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, episode_account_id, file_name
          ORDER BY line_no DESC, op DESC,
            episode_no DESC NULLS LAST, patient_id DESC NULLS LAST, debtor_type DESC NULLS LAST,
            account_status DESC NULLS LAST, total_charges DESC NULLS LAST, balance DESC NULLS LAST,
            admitted_at DESC NULLS LAST, last_modified DESC NULLS LAST, remarks DESC NULLS LAST) AS rn
        FROM account_changes WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL)
  WHERE rn = 1)
SELECT schema_name, episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges, balance,
  admitted_at, last_modified, remarks, NULL::TIMESTAMP AS valid_from,
  (SELECT min(t) FROM v WHERE v.schema_name = s.schema_name AND v.episode_account_id = s.episode_account_id) AS valid_to
FROM account_snapshot s WHERE episode_account_id IS NOT NULL
UNION ALL
SELECT schema_name, episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges, balance,
  admitted_at, last_modified, remarks, t, valid_to
FROM (SELECT *, lead(t) OVER (PARTITION BY schema_name, episode_account_id ORDER BY t) AS valid_to FROM v)
WHERE op <> 'D'
