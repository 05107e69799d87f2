WITH checkouts AS (
    SELECT DISTINCT left(path, length(path) - 5) AS checkout FROM path_listing WHERE path LIKE '%/.git'
), files AS (
    SELECT l.path, l.size_bytes, c.checkout FROM path_listing l JOIN checkouts c ON starts_with(l.path, c.checkout || '/')
    WHERE l.kind = 'file' QUALIFY rank() OVER (PARTITION BY l.path ORDER BY length(c.checkout) DESC) = 1
), licences AS (
    SELECT owner_login, name, license.spdx_id AS spdx_id FROM repo_metadata
    QUALIFY row_number() OVER (PARTITION BY owner_login, name ORDER BY crawled_at DESC, repo_id DESC) = 1
)
SELECT r.repository_owner, r.repository_name, substr(f.path, length(f.checkout) + 2) AS file_path, f.size_bytes, i.spdx_id
FROM files f JOIN repositories r ON r.repository_path = f.checkout
LEFT JOIN licences i ON i.owner_login = r.repository_owner AND i.name = r.repository_name
WHERE NOT list_contains(string_split(substr(f.path, length(f.checkout) + 2), '/'), '.git')
