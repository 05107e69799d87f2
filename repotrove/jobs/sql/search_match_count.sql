-- Rows and distinct repositories each preset search matches before its top hits are kept.
WITH presets(project, language) AS (
    VALUES ('python', 'python'), ('jupyter', 'jupyter notebook'), ('java', 'java')
), matches AS (
    SELECT p.project, m.owner_login, m.name
    FROM presets p
    JOIN repo_metadata m ON lower(m.language) = p.language AND m.archived = false
), per_repository AS (
    SELECT project, owner_login, name, count(*) AS rows_held FROM matches GROUP BY ALL
)
SELECT p.project, coalesce(sum(r.rows_held), 0)::BIGINT AS matches, count(r.project) AS repositories
FROM presets p
LEFT JOIN per_repository r ON r.project = p.project
GROUP BY p.project
