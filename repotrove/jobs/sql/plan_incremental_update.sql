WITH pushes AS (
    SELECT repo_id, pushed_at FROM repo_metadata QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) = 1
), ids AS (
    SELECT owner_login, name, repo_id FROM repo_metadata
    QUALIFY row_number() OVER (PARTITION BY owner_login, name ORDER BY crawled_at DESC, repo_id DESC) = 1
)
SELECT r.repository_owner, r.repository_name, r.repository_path, r.clone_url, r.last_pulled, p.pushed_at
FROM repositories r
LEFT JOIN ids i ON i.owner_login = r.repository_owner AND i.name = r.repository_name
LEFT JOIN pushes p ON p.repo_id = i.repo_id
WHERE (r.repository_owner, r.repository_name) IN (SELECT (repository_owner, repository_name) FROM projects)
  AND r.repository_path || '/.git' IN (SELECT path FROM path_listing WHERE path IS NOT NULL)
  AND (r.last_pulled IS NULL OR p.pushed_at IS NULL OR r.last_pulled < p.pushed_at)
