-- Row counts of the three catalog tables, which init leaves as they are.
SELECT 'projects' AS table_name, count(*) AS row_count FROM projects
UNION ALL
SELECT 'repositories', count(*) FROM repositories
UNION ALL
SELECT 'query_results', count(*) FROM query_results
