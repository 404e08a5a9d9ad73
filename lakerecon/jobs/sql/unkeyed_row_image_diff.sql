-- Posting row images whose copy count differs between source and full load + I - D.
WITH r AS (
  SELECT schema_name, account_code, acc_period, cost_centre, debit_amount, credit_amount, journal_ref, posted_at, modified_at,
    1 AS s, 0 AS l FROM post_source
  UNION ALL SELECT schema_name, account_code, acc_period, cost_centre, debit_amount, credit_amount, journal_ref, posted_at, modified_at,
    0, 1 FROM post_snapshot
  UNION ALL SELECT schema_name, account_code, acc_period, cost_centre, debit_amount, credit_amount, journal_ref, posted_at, modified_at,
    0, CASE op WHEN 'I' THEN 1 ELSE -1 END FROM post_changes WHERE op IN ('I', 'D'))
SELECT schema_name, account_code, acc_period, cost_centre, debit_amount, credit_amount, journal_ref, posted_at, modified_at,
  CAST(sum(s) AS BIGINT) AS source_copies, CAST(sum(l) AS BIGINT) AS lake_copies
FROM r GROUP BY ALL HAVING sum(s) <> sum(l)
