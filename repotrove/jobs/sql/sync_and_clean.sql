-- Catalog state after syncing with staging and then deleting repositories that no remaining membership holds.
WITH qualifying AS (
    SELECT q.* FROM query_results q
    WHERE EXISTS (SELECT 1 FROM projects p WHERE p.project = q.project
                  AND p.repository_owner = q.repository_owner AND p.repository_name = q.repository_name)
), refreshed AS (
    SELECT repository_owner, repository_name, clone_url
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
), synced_repositories AS (
    SELECT DISTINCT r.* FROM repositories r
    WHERE NOT EXISTS (SELECT 1 FROM refreshed f
                      WHERE f.repository_owner = r.repository_owner AND f.repository_name = r.repository_name)
    UNION ALL
    SELECT repository_owner, repository_name, CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT), clone_url,
           CAST(NULL AS VARCHAR)
    FROM refreshed
), new_projects AS (
    SELECT DISTINCT p.project, p.repository_owner, p.repository_name FROM projects p
    WHERE EXISTS (SELECT 1 FROM query_results q WHERE q.project = p.project
                  AND q.repository_owner = p.repository_owner AND q.repository_name = p.repository_name)
), new_repositories AS (
    SELECT r.* FROM synced_repositories r
    WHERE EXISTS (SELECT 1 FROM new_projects p
                  WHERE p.repository_owner = r.repository_owner AND p.repository_name = r.repository_name)
)
SELECT 'projects' AS table_name, project, repository_owner, repository_name, CAST(NULL AS TIMESTAMP) AS last_pulled,
       CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url, CAST(NULL AS VARCHAR) AS repository_path
FROM new_projects
UNION ALL
SELECT 'repositories', NULL, repository_owner, repository_name, last_pulled, cleaned, clone_url, repository_path
FROM new_repositories
