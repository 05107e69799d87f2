-- Per project: distinct checkout paths of tracked members, and the listed files strictly below any of them (each file
-- once per project) with their total size.
WITH paths AS (
    SELECT DISTINCT p.project, r.repository_path
    FROM (SELECT DISTINCT project, repository_owner, repository_name FROM projects) p
    JOIN (SELECT DISTINCT * FROM repositories) r
      ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
    WHERE r.repository_path IS NOT NULL
), files AS (
    SELECT DISTINCT a.project, l.path, l.size_bytes
    FROM paths a
    JOIN path_listing l ON starts_with(l.path, a.repository_path || '/')
    WHERE l.kind = 'file'
), sizes AS (
    SELECT project, count(*) AS files, coalesce(sum(size_bytes), 0) AS bytes FROM files GROUP BY ALL
)
SELECT a.project, count(*) AS checkout_paths, CAST(coalesce(max(s.files), 0) AS BIGINT) AS files,
       CAST(coalesce(max(s.bytes), 0) AS BIGINT) AS bytes
FROM paths a
LEFT JOIN sizes s ON s.project = a.project
GROUP BY a.project
