-- Download plan of project 'python' with updates, and each planned repository's last pull time: the latest successful
-- attempt, else the stored value.
WITH members AS (
    SELECT r.repository_owner, r.repository_name, r.repository_path, r.clone_url, r.last_pulled
    FROM (SELECT DISTINCT project, repository_owner, repository_name FROM projects) p
    JOIN (SELECT DISTINCT * FROM repositories) r
      ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
    WHERE p.project = 'python'
), pulled AS (
    SELECT repository_owner, repository_name, max(attempted_at) AS pulled_at
    FROM fetch_attempts WHERE outcome = 'ok'
    GROUP BY ALL
), states AS (
    SELECT m.*,
           CASE WHEN repository_path IS NULL THEN NULL
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path || '/.git') THEN 'git'
                WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = m.repository_path) THEN 'not_git'
                ELSE 'missing' END AS state
    FROM members m
)
SELECT s.repository_owner, s.repository_name, s.repository_path, s.clone_url, s.state,
       CASE s.state WHEN 'git' THEN 'pull' WHEN 'not_git' THEN 'clone_into' WHEN 'missing' THEN 'clone'
                    ELSE 'no_path' END AS action,
       coalesce(u.pulled_at, s.last_pulled) AS last_pulled
FROM states s
LEFT JOIN pulled u ON u.repository_owner = s.repository_owner AND u.repository_name = s.repository_name
