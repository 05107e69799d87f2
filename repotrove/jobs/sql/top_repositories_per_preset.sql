-- The 100 most-starred matches of each preset search, numbered in search order.
WITH presets(project, language) AS (
    VALUES ('python', 'python'), ('jupyter', 'jupyter notebook'), ('java', 'java')
), numbered AS (
    SELECT p.project,
           row_number() OVER (PARTITION BY p.project
                              ORDER BY m.stars DESC, m.owner_login, m.name, m.ssh_url, m.repo_id, m.crawled_at)
               AS position,
           m.repo_id, m.owner_login, m.name, m.stars
    FROM presets p
    JOIN repo_metadata m ON lower(m.language) = p.language AND m.archived = false
)
SELECT * FROM numbered WHERE position <= 100
