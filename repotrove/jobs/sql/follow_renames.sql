-- The catalog with each key that no repository has any more replaced by the latest name of the repository last seen under it.
WITH seen AS (
    SELECT * FROM repo_metadata WHERE repo_id IS NOT NULL AND owner_login IS NOT NULL AND name IS NOT NULL
), latest AS (
    SELECT repo_id, owner_login, name, ssh_url FROM seen
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC NULLS LAST, owner_login DESC, name DESC, ssh_url DESC NULLS LAST) = 1
), holder AS (
    SELECT repo_id, owner_login, name FROM seen
    QUALIFY row_number() OVER (PARTITION BY owner_login, name ORDER BY crawled_at DESC NULLS LAST, repo_id DESC) = 1
), moves AS (
    SELECT h.owner_login AS old_owner, h.name AS old_name, l.owner_login AS new_owner, l.name AS new_name, l.ssh_url AS new_url
    FROM holder h JOIN latest l USING (repo_id)
    WHERE NOT EXISTS (SELECT 1 FROM latest u WHERE u.owner_login = h.owner_login AND u.name = h.name)
), tracked AS (
    SELECT coalesce(m.new_owner, r.repository_owner) AS owner, coalesce(m.new_name, r.repository_name) AS name, r.last_pulled, r.cleaned,
           CASE WHEN m.new_owner IS NULL THEN r.clone_url ELSE m.new_url END AS clone_url, r.repository_path
    FROM repositories r LEFT JOIN moves m ON m.old_owner = r.repository_owner AND m.old_name = r.repository_name
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(m.new_owner, r.repository_owner), coalesce(m.new_name, r.repository_name)
        ORDER BY m.new_owner IS NULL DESC, r.repository_owner DESC, r.repository_name DESC, r.last_pulled DESC NULLS LAST,
                 r.cleaned DESC NULLS LAST, r.clone_url DESC NULLS LAST, r.repository_path DESC NULLS LAST) = 1
)
SELECT DISTINCT 'projects' AS table_name, p.project, coalesce(m.new_owner, p.repository_owner) AS repository_owner,
       coalesce(m.new_name, p.repository_name) AS repository_name, CAST(NULL AS TIMESTAMP) AS last_pulled,
       CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url, CAST(NULL AS VARCHAR) AS repository_path
FROM projects p LEFT JOIN moves m ON m.old_owner = p.repository_owner AND m.old_name = p.repository_name
UNION ALL
SELECT 'repositories', NULL, owner, name, last_pulled, cleaned, clone_url, repository_path FROM tracked
