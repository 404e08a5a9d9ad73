-- Non-NULL keys held more than once per side and schema, and whether all copies are equal.
SELECT 'source' AS side, schema_name, episode_account_id, CAST(count(*) AS BIGINT) AS copies,
  count(DISTINCT (episode_no, patient_id, debtor_type, account_status, total_charges, balance, admitted_at, last_modified, remarks)) = 1 AS identical_copies
FROM account_source WHERE episode_account_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'snapshot', schema_name, episode_account_id, count(*),
  count(DISTINCT (episode_no, patient_id, debtor_type, account_status, total_charges, balance, admitted_at, last_modified, remarks)) = 1
FROM account_snapshot WHERE episode_account_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
