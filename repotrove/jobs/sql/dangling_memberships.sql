-- Memberships whose repository has no repositories row.
SELECT DISTINCT p.project, p.repository_owner, p.repository_name FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM repositories r
                  WHERE r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name)
