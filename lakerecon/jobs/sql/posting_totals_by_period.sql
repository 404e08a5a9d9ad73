-- Debit and credit totals per schema and period: source against full load + I - D.
WITH r AS (
  SELECT schema_name, acc_period, debit_amount AS dr, credit_amount AS cr, 1 AS src, 0 AS sgn FROM post_source
  UNION ALL SELECT schema_name, acc_period, debit_amount, credit_amount, 0, 1 FROM post_snapshot
  UNION ALL SELECT schema_name, acc_period, debit_amount, credit_amount, 0, CASE op WHEN 'I' THEN 1 ELSE -1 END
  FROM post_changes WHERE op IN ('I', 'D')),
g AS (SELECT schema_name, acc_period,
  COALESCE(sum(dr) FILTER (WHERE src = 1), 0) AS sd, COALESCE(sum(dr * sgn) FILTER (WHERE src = 0), 0) AS ld,
  COALESCE(sum(cr) FILTER (WHERE src = 1), 0) AS sc, COALESCE(sum(cr * sgn) FILTER (WHERE src = 0), 0) AS lc
  FROM r GROUP BY ALL)
SELECT schema_name, acc_period, CAST(sd AS DECIMAL(38,2)) AS source_debit, CAST(ld AS DECIMAL(38,2)) AS lake_debit,
  CAST(ld - sd AS DECIMAL(38,2)) AS debit_diff, CAST(sc AS DECIMAL(38,2)) AS source_credit,
  CAST(lc AS DECIMAL(38,2)) AS lake_credit, CAST(lc - sc AS DECIMAL(38,2)) AS credit_diff
FROM g
