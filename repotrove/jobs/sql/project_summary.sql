-- Per project: members, members with a repositories row, with a checkout path, and pulled at least once.
SELECT p.project, count(*) AS members, count(r.repository_owner) AS tracked, count(r.repository_path) AS with_path,
       count(r.last_pulled) AS pulled
FROM (SELECT DISTINCT * FROM projects) p
LEFT JOIN (SELECT DISTINCT * FROM repositories) r
  ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
GROUP BY p.project
