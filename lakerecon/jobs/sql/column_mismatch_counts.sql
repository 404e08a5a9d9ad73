-- Per schema and payload column: keys held once on both sides, and how many differ.
WITH cur AS {{replay_current_rows}},
s1 AS (SELECT * FROM account_source WHERE episode_account_id IS NOT NULL
       QUALIFY count(*) OVER (PARTITION BY schema_name, episode_account_id) = 1),
l1 AS (SELECT * FROM cur WHERE episode_account_id IS NOT NULL
       QUALIFY count(*) OVER (PARTITION BY schema_name, episode_account_id) = 1),
m AS (SELECT s.schema_name,
  s.episode_no IS DISTINCT FROM l.episode_no AS episode_no, s.patient_id IS DISTINCT FROM l.patient_id AS patient_id,
  s.debtor_type IS DISTINCT FROM l.debtor_type AS debtor_type, s.account_status IS DISTINCT FROM l.account_status AS account_status,
  s.total_charges IS DISTINCT FROM l.total_charges AS total_charges, s.balance IS DISTINCT FROM l.balance AS balance,
  s.admitted_at IS DISTINCT FROM l.admitted_at AS admitted_at, s.last_modified IS DISTINCT FROM l.last_modified AS last_modified,
  s.remarks IS DISTINCT FROM l.remarks AS remarks
  FROM s1 s JOIN l1 l USING (schema_name, episode_account_id)),
u AS (UNPIVOT m ON episode_no, patient_id, debtor_type, account_status, total_charges, balance, admitted_at, last_modified, remarks
      INTO NAME column_name VALUE differs)
SELECT schema_name, column_name, CAST(count(*) AS BIGINT) AS matched_keys, CAST(count(*) FILTER (WHERE differs) AS BIGINT) AS mismatches
FROM u GROUP BY ALL
