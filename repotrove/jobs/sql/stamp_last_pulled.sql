-- Repositories with last_pulled set to the latest successful attempt where one exists.
WITH pulled AS (
    SELECT repository_owner, repository_name, max(attempted_at) AS pulled_at
    FROM fetch_attempts WHERE outcome = 'ok'
    GROUP BY ALL
)
SELECT r.repository_owner, r.repository_name, coalesce(u.pulled_at, r.last_pulled) AS last_pulled, r.cleaned,
       r.clone_url, r.repository_path
FROM (SELECT DISTINCT * FROM repositories) r
LEFT JOIN pulled u ON u.repository_owner = r.repository_owner AND u.repository_name = r.repository_name
