-- Catalog state after adding staging with base path './scratch', keeping last_pulled and cleaned of repositories
-- that were already tracked.
WITH staged AS (
    SELECT repository_owner, repository_name, clone_url
    FROM query_results
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
), old AS (
    SELECT DISTINCT * FROM repositories
), new_projects AS (
    SELECT project, repository_owner, repository_name FROM projects
    UNION
    SELECT project, repository_owner, repository_name FROM query_results
), new_repositories AS (
    SELECT r.* FROM old r
    WHERE NOT EXISTS (SELECT 1 FROM staged s
                      WHERE s.repository_owner = r.repository_owner AND s.repository_name = r.repository_name)
    UNION ALL
    SELECT s.repository_owner, s.repository_name, o.last_pulled, o.cleaned, s.clone_url,
           './scratch' || '/' || s.repository_owner || '/' || s.repository_name
    FROM staged s
    LEFT JOIN old o ON o.repository_owner = s.repository_owner AND o.repository_name = s.repository_name
)
SELECT 'projects' AS table_name, project, repository_owner, repository_name, CAST(NULL AS TIMESTAMP) AS last_pulled,
       CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url, CAST(NULL AS VARCHAR) AS repository_path
FROM new_projects
UNION ALL
SELECT 'repositories', NULL, repository_owner, repository_name, last_pulled, cleaned, clone_url, repository_path
FROM new_repositories
