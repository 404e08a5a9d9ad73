-- Whole-row multiset comparison of source and replayed lake rows per site schema.
WITH cur AS {{replay_current_rows}},
r AS (SELECT *, 1 AS s, 0 AS l FROM account_source UNION ALL SELECT *, 0, 1 FROM cur),
g AS (SELECT schema_name, sum(s) AS s, sum(l) AS l FROM r
      GROUP BY schema_name, episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges,
               balance, admitted_at, last_modified, remarks),
d AS (SELECT schema_name, sum(s) AS sr, sum(l) AS lr, sum(greatest(s - l, 0)) AS os, sum(greatest(l - s, 0)) AS ol
      FROM g GROUP BY schema_name)
SELECT x.schema_name, CAST(COALESCE(sr, 0) AS BIGINT) AS source_rows, CAST(COALESCE(lr, 0) AS BIGINT) AS lake_rows,
  CAST(COALESCE(os, 0) AS BIGINT) AS rows_only_in_source, CAST(COALESCE(ol, 0) AS BIGINT) AS rows_only_in_lake,
  COALESCE(os, 0) = 0 AND COALESCE(ol, 0) = 0 AS equal
FROM site_schemas x LEFT JOIN d USING (schema_name)
