-- State of every checkout path in the catalog: a git checkout, another listed path, or missing.
SELECT DISTINCT r.repository_path,
       CASE WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = r.repository_path || '/.git') THEN 'git'
            WHEN EXISTS (SELECT 1 FROM path_listing l WHERE l.path = r.repository_path) THEN 'not_git'
            ELSE 'missing' END AS state
FROM repositories r
WHERE r.repository_path IS NOT NULL
