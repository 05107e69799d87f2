-- Download plan of every project's tracked members from the disk listing: a '.git' under the path means pull, another
-- listed path a clone into it, an unlisted path a clone, a NULL path no action.
WITH members AS (
    SELECT p.project, r.repository_owner, r.repository_name, r.repository_path, r.clone_url
    FROM (SELECT DISTINCT project, repository_owner, repository_name FROM projects) p
    JOIN (SELECT DISTINCT * FROM repositories) r
      ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
), states AS (
    SELECT m.*,
           CASE WHEN repository_path IS NULL THEN NULL
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path || '/.git') THEN 'git'
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path) THEN 'not_git'
                ELSE 'missing' END AS state
    FROM members m
)
SELECT project, repository_owner, repository_name, repository_path, clone_url, state,
       CASE state WHEN 'git' THEN 'pull' WHEN 'not_git' THEN 'clone_into' WHEN 'missing' THEN 'clone'
                  ELSE 'no_path' END AS action
FROM states
