-- Tracked members of the project labelled 'project', with where each is checked out from and to.
SELECT r.repository_owner, r.repository_name, r.repository_path, r.clone_url
FROM projects p
JOIN (SELECT DISTINCT * FROM repositories) r
  ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
WHERE p.project = 'project'
