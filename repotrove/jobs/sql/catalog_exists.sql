-- All three tables are present wherever the statement can name them.
SELECT table_name, present
FROM (VALUES ('projects', (SELECT count(*) >= 0 FROM projects)),
             ('repositories', (SELECT count(*) >= 0 FROM repositories)),
             ('query_results', (SELECT count(*) >= 0 FROM query_results))) AS t(table_name, present)
