-- Memberships that staging no longer holds: what syncing removes.
SELECT DISTINCT p.project, p.repository_owner, p.repository_name FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM query_results q WHERE q.project = p.project
                  AND q.repository_owner = p.repository_owner AND q.repository_name = p.repository_name)
