-- Every (project, key) of a usable hit, and per key the URL of its last hit and its latest successful fetch.
WITH found AS (
    SELECT r.project, r.started_at, h.*
    FROM hits h JOIN search_runs r USING (run_id)
    WHERE h.hit_rank <= greatest(r.head, 0) AND h.owner_login IS NOT NULL AND h.name IS NOT NULL
), last_hit AS (
    SELECT * FROM found
    QUALIFY row_number() OVER (PARTITION BY owner_login, name ORDER BY started_at DESC NULLS LAST, run_id DESC, hit_rank DESC,
                               ssh_url DESC NULLS LAST) = 1
), pulled AS (
    SELECT repository_owner, repository_name, max(attempted_at) AS last_pulled FROM fetch_attempts WHERE outcome = 'ok' GROUP BY ALL
)
SELECT DISTINCT 'projects' AS table_name, project, owner_login AS repository_owner, name AS repository_name,
       CAST(NULL AS TIMESTAMP) AS last_pulled, CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url,
       CAST(NULL AS VARCHAR) AS repository_path
FROM found
UNION ALL
SELECT 'repositories', NULL, h.owner_login, h.name, p.last_pulled, NULL, h.ssh_url, './scratch/' || h.owner_login || '/' || h.name
FROM last_hit h
LEFT JOIN pulled p ON p.repository_owner = h.owner_login AND p.repository_name = h.name
