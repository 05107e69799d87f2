-- Repositories that some membership, of any project, still holds; the rest are deleted.
SELECT DISTINCT r.* FROM repositories r
WHERE EXISTS (SELECT 1 FROM projects p
              WHERE p.repository_owner = r.repository_owner AND p.repository_name = r.repository_name)
