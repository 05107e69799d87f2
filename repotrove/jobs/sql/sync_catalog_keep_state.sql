-- Catalog state after syncing with staging, keeping pull state and checkout paths: repositories staged for a project
-- that holds them take the latest qualifying clone URL; memberships no longer staged are removed in every project.
WITH qualifying AS (
    SELECT q.* FROM query_results q
    WHERE EXISTS (SELECT 1 FROM projects p WHERE p.project = q.project
                  AND p.repository_owner = q.repository_owner AND p.repository_name = q.repository_name)
), refreshed AS (
    SELECT repository_owner, repository_name, clone_url
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
), old AS (
    SELECT DISTINCT * FROM repositories
), new_repositories AS (
    SELECT r.* FROM old r
    WHERE NOT EXISTS (SELECT 1 FROM refreshed f
                      WHERE f.repository_owner = r.repository_owner AND f.repository_name = r.repository_name)
    UNION ALL
    SELECT f.repository_owner, f.repository_name, o.last_pulled, o.cleaned, f.clone_url, o.repository_path
    FROM refreshed f
    LEFT JOIN old o ON o.repository_owner = f.repository_owner AND o.repository_name = f.repository_name
), new_projects AS (
    SELECT DISTINCT p.project, p.repository_owner, p.repository_name FROM projects p
    WHERE EXISTS (SELECT 1 FROM query_results q WHERE q.project = p.project
                  AND q.repository_owner = p.repository_owner AND q.repository_name = p.repository_name)
)
SELECT 'projects' AS table_name, project, repository_owner, repository_name, CAST(NULL AS TIMESTAMP) AS last_pulled,
       CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url, CAST(NULL AS VARCHAR) AS repository_path
FROM new_projects
UNION ALL
SELECT 'repositories', NULL, repository_owner, repository_name, last_pulled, cleaned, clone_url, repository_path
FROM new_repositories
