-- Git checkouts on the disk that are neither a repository's checkout path nor below one.
WITH checkouts AS (
    SELECT DISTINCT left(path, length(path) - 5) AS path FROM path_listing WHERE ends_with(path, '/.git')
)
SELECT c.path FROM checkouts c
WHERE NOT EXISTS (SELECT 1 FROM repositories r
                  WHERE r.repository_path = c.path OR starts_with(c.path, r.repository_path || '/'))
