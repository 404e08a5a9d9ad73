-- Whether each catalog table's key can be checked.
SELECT table_name, key_column, COALESCE(keyed, strpos(key_column, '_ID') > 0, false) AS keyed FROM table_catalog
