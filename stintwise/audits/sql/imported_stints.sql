SELECT * FROM import_stint_csv WHERE status = 'ok'
