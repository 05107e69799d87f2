-- Number of each project's tracked members per download action.
WITH members AS (
    SELECT p.project, r.repository_path
    FROM (SELECT DISTINCT project, repository_owner, repository_name FROM projects) p
    JOIN (SELECT DISTINCT * FROM repositories) r
      ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
)
SELECT project,
       CASE WHEN repository_path IS NULL THEN 'no_path'
            WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path || '/.git') THEN 'pull'
            WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path) THEN 'clone_into'
            ELSE 'clone' END AS action,
       count(*) AS repositories
FROM members m
GROUP BY ALL
