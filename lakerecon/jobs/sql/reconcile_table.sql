-- The three report rows of FINBAY.EPISODE_ACCOUNT.
SELECT * FROM {{reconcile_all_tables}} WHERE schema_name = 'FINBAY' AND table_name = 'EPISODE_ACCOUNT'
