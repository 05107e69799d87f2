-- Outermost checkouts that are no needed path, lie below none and have none below them, with the files below each.
WITH checkouts AS (
    SELECT DISTINCT left(path, length(path) - 5) AS path FROM path_listing WHERE ends_with(path, '/.git')
), needed AS (
    SELECT DISTINCT coalesce(r.repository_path, './scratch/' || p.repository_owner || '/' || p.repository_name) AS path
    FROM projects p
    LEFT JOIN repositories r ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
), removable AS (
    SELECT path FROM checkouts
    EXCEPT
    SELECT c.path FROM checkouts c
    JOIN needed n ON n.path = c.path OR starts_with(c.path, n.path || '/') OR starts_with(n.path, c.path || '/')
), outermost AS (
    SELECT path FROM removable
    EXCEPT
    SELECT r.path FROM removable r JOIN removable o ON starts_with(r.path, o.path || '/')
)
SELECT o.path, count(l.path) AS files, CAST(coalesce(sum(l.size_bytes), 0) AS BIGINT) AS size_bytes
FROM outermost o
LEFT JOIN path_listing l ON l.kind = 'file' AND starts_with(l.path, o.path || '/')
GROUP BY o.path
