-- Tracked repositories whose clone URL syncing would change, with the old and the new URL.
WITH qualifying AS (
    SELECT q.* FROM query_results q
    WHERE EXISTS (SELECT 1 FROM projects p WHERE p.project = q.project
                  AND p.repository_owner = q.repository_owner AND p.repository_name = q.repository_name)
), refreshed AS (
    SELECT repository_owner, repository_name, clone_url AS new_clone_url
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
)
SELECT f.repository_owner, f.repository_name, r.clone_url AS old_clone_url, f.new_clone_url
FROM refreshed f
JOIN (SELECT DISTINCT * FROM repositories) r
  ON r.repository_owner = f.repository_owner AND r.repository_name = f.repository_name
WHERE r.clone_url IS DISTINCT FROM f.new_clone_url
