-- What has to change so that the replayed accounts equal the source's, for keys it holds once.
WITH cur AS ({{replay_current_rows}}),
s AS (SELECT *, count(*) OVER (PARTITION BY schema_name, episode_account_id) AS n
      FROM account_source WHERE episode_account_id IS NOT NULL),
good AS (SELECT schema_name, episode_account_id FROM cur WHERE episode_account_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1
         INTERSECT
         SELECT schema_name, episode_account_id FROM
           (SELECT * EXCLUDE (n) FROM s WHERE n = 1 INTERSECT SELECT * FROM cur))
SELECT schema_name,
  CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.schema_name = s.schema_name AND c.episode_account_id = s.episode_account_id)
       THEN 'U' ELSE 'I' END AS op,
  episode_account_id, episode_no, patient_id, debtor_type, account_status, total_charges, balance,
  admitted_at, last_modified, remarks
FROM s WHERE n = 1
  AND NOT EXISTS (SELECT 1 FROM good g WHERE g.schema_name = s.schema_name AND g.episode_account_id = s.episode_account_id)
UNION ALL
SELECT DISTINCT schema_name, 'D', episode_account_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM cur c WHERE episode_account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.schema_name = c.schema_name AND s.episode_account_id = c.episode_account_id)
