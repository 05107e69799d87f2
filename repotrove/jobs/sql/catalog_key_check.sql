-- Key problems of the three catalog tables: key values held by several rows, and key values with a NULL part.
WITH keyed AS (
    SELECT 'projects' AS table_name, project, repository_owner, repository_name FROM projects
    UNION ALL
    SELECT 'repositories', NULL, repository_owner, repository_name FROM repositories
    UNION ALL
    SELECT 'query_results', project, repository_owner, repository_name FROM query_results
), counted AS (
    SELECT table_name, project, repository_owner, repository_name, count(*) AS row_count
    FROM keyed
    GROUP BY ALL
)
SELECT table_name, project, repository_owner, repository_name, 'duplicate_key' AS problem, row_count
FROM counted WHERE row_count > 1
UNION ALL
SELECT table_name, project, repository_owner, repository_name, 'null_key', row_count
FROM counted
WHERE repository_owner IS NULL OR repository_name IS NULL OR (table_name <> 'repositories' AND project IS NULL)
