-- The ten most-starred Python matches staged and added to an empty catalog with base path './scratch', as the
-- project's download list.
WITH top_hits AS (
    SELECT * FROM repo_metadata WHERE lower(language) = 'python' AND archived = false
    ORDER BY stars DESC, owner_login, name, ssh_url
    LIMIT 10
), kept AS (
    SELECT * FROM top_hits
    QUALIFY row_number() OVER (PARTITION BY owner_login, name ORDER BY stars ASC, ssh_url DESC) = 1
)
SELECT owner_login AS repository_owner, name AS repository_name,
       './scratch' || '/' || owner_login || '/' || name AS repository_path, ssh_url AS clone_url
FROM kept
