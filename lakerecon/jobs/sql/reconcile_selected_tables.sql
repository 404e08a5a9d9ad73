-- The report rows of FINMAIN, FINBAY, FINHILL x EPISODE_ACCOUNT, GL_POST, RECEIPT (all of them
-- are site schemas and catalog tables here, so these are rows of the full report).
SELECT * FROM {{reconcile_all_tables}}
WHERE schema_name IN ('FINMAIN', 'FINBAY', 'FINHILL') AND table_name IN ('EPISODE_ACCOUNT', 'GL_POST', 'RECEIPT')
