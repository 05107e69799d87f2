-- Staged rows that are not yet memberships of their project.
SELECT DISTINCT q.project, q.repository_owner, q.repository_name, q.clone_url FROM query_results q
WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.project = q.project
                  AND p.repository_owner = q.repository_owner AND p.repository_name = q.repository_name)
