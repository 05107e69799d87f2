-- Download plan of project 'python' without updates: existing checkouts are skipped, last_pulled is as stored.
WITH members AS (
    SELECT r.repository_owner, r.repository_name, r.repository_path, r.clone_url, r.last_pulled
    FROM (SELECT DISTINCT project, repository_owner, repository_name FROM projects) p
    JOIN (SELECT DISTINCT * FROM repositories) r
      ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
    WHERE p.project = 'python'
), states AS (
    SELECT m.*,
           CASE WHEN repository_path IS NULL THEN NULL
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path || '/.git') THEN 'git'
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path) THEN 'not_git'
                ELSE 'missing' END AS state
    FROM members m
)
SELECT repository_owner, repository_name, repository_path, clone_url, state,
       CASE state WHEN 'git' THEN 'skip' WHEN 'not_git' THEN 'clone_into' WHEN 'missing' THEN 'clone'
                  ELSE 'no_path' END AS action,
       last_pulled
FROM states
