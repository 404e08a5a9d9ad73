-- Quarantined change-row copies: unknown flag, NULL key of the keyed table, or a repeat of an
-- identical earlier row (n copies give n - 1), first reason that applies.
WITH r AS (
  SELECT 'EPISODE_ACCOUNT' AS table_name, schema_name, file_name, line_no, op, episode_account_id AS key_value, true AS keyed,
    row_number() OVER (PARTITION BY schema_name, file_name, line_no, op, episode_account_id, episode_no, patient_id,
      debtor_type, account_status, total_charges, balance, admitted_at, last_modified, remarks) AS copy
  FROM account_changes
  UNION ALL
  SELECT 'GL_POST', schema_name, file_name, line_no, op, NULL, false,
    row_number() OVER (PARTITION BY schema_name, file_name, line_no, op, account_code, acc_period, cost_centre,
      debit_amount, credit_amount, journal_ref, posted_at, modified_at)
  FROM post_changes)
SELECT table_name, schema_name, file_name, line_no, op, CAST(key_value AS BIGINT) AS key_value,
  CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'unknown_flag'
       WHEN keyed AND key_value IS NULL THEN 'null_key' ELSE 'repeated_row' END AS reason
FROM r WHERE op IS NULL OR op NOT IN ('I', 'U', 'D') OR (keyed AND key_value IS NULL) OR copy > 1
