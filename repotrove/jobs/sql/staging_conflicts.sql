-- Repositories staged under several projects: how many projects and distinct clone URLs, and the URL adding keeps.
WITH staged AS (
    SELECT DISTINCT * FROM query_results
), winners AS (
    SELECT repository_owner, repository_name, clone_url AS winning_clone_url
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
), counted AS (
    SELECT repository_owner, repository_name, count(DISTINCT project) AS projects,
           count(DISTINCT clone_url) AS clone_urls
    FROM staged
    GROUP BY ALL
)
SELECT c.repository_owner, c.repository_name, c.projects, c.clone_urls, w.winning_clone_url
FROM counted c
JOIN winners w ON w.repository_owner = c.repository_owner AND w.repository_name = c.repository_name
WHERE c.projects >= 2
