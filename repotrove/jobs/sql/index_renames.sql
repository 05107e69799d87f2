-- repo_ids seen under two or more (owner, name) keys: the key of the latest crawl (ties to the greatest key) and the
-- sorted 'owner/name' keys of the repo_id that the catalog tracks.
WITH seen AS (
    SELECT repo_id, owner_login, name, max(crawled_at) AS seen_at FROM repo_metadata GROUP BY ALL
), tracked AS (
    SELECT DISTINCT repository_owner, repository_name FROM repositories
), ranked AS (
    SELECT s.*, t.repository_owner IS NOT NULL AS is_tracked,
           row_number() OVER (PARTITION BY s.repo_id ORDER BY s.seen_at DESC, s.owner_login DESC, s.name DESC) AS recency
    FROM seen s
    LEFT JOIN tracked t ON t.repository_owner = s.owner_login AND t.repository_name = s.name
)
SELECT repo_id, count(*) AS name_count,
       max(owner_login) FILTER (WHERE recency = 1) AS current_owner,
       max(name) FILTER (WHERE recency = 1) AS current_name,
       coalesce(list_sort(list(owner_login || '/' || name) FILTER (WHERE is_tracked)), []::VARCHAR[]) AS tracked_names
FROM ranked
GROUP BY repo_id
HAVING count(*) >= 2
