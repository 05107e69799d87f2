-- Repositories that no membership of any project holds: what cleaning deletes.
SELECT DISTINCT r.* FROM repositories r
WHERE NOT EXISTS (SELECT 1 FROM projects p
                  WHERE p.repository_owner = r.repository_owner AND p.repository_name = r.repository_name)
