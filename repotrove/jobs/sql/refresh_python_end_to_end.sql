-- Download plan of project 'python' after staging the python preset search (top 5000) and adding it with base path
-- './scratch' to the existing catalog.
WITH top_hits AS (
    SELECT * FROM repo_metadata WHERE lower(language) = 'python' AND archived = false
    ORDER BY stars DESC, owner_login, name, ssh_url, repo_id, crawled_at
    LIMIT 5000
), staged AS (
    SELECT owner_login AS repository_owner, name AS repository_name, ssh_url AS clone_url
    FROM top_hits
    QUALIFY row_number() OVER (PARTITION BY owner_login, name
                               ORDER BY stars ASC, ssh_url DESC, repo_id DESC, crawled_at DESC) = 1
), new_projects AS (
    SELECT project, repository_owner, repository_name FROM projects
    UNION
    SELECT 'python', repository_owner, repository_name FROM staged
), new_repositories AS (
    SELECT DISTINCT r.repository_owner, r.repository_name, r.repository_path, r.clone_url FROM repositories r
    WHERE NOT EXISTS (SELECT 1 FROM staged s
                      WHERE s.repository_owner = r.repository_owner AND s.repository_name = r.repository_name)
    UNION ALL
    SELECT repository_owner, repository_name, './scratch' || '/' || repository_owner || '/' || repository_name,
           clone_url
    FROM staged
), states AS (
    SELECT r.*,
           CASE WHEN r.repository_path IS NULL THEN NULL
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = r.repository_path || '/.git') THEN 'git'
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = r.repository_path) THEN 'not_git'
                ELSE 'missing' END AS state
    FROM new_projects p
    JOIN new_repositories r ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
    WHERE p.project = 'python'
)
SELECT repository_owner, repository_name, repository_path, clone_url, state,
       CASE state WHEN 'git' THEN 'pull' WHEN 'not_git' THEN 'clone_into' WHEN 'missing' THEN 'clone'
                  ELSE 'no_path' END AS action
FROM states
