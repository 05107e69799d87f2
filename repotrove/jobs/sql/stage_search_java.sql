-- Staging rows of a search: top 5000 matches in search order, the last row per (owner, name).
WITH matches AS (
    SELECT * FROM repo_metadata WHERE lower(language) = 'java' AND archived = false
), top_hits AS (
    SELECT * FROM matches
    ORDER BY stars DESC, owner_login, name, ssh_url, repo_id, crawled_at
    LIMIT 5000
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY owner_login, name
        ORDER BY stars ASC, ssh_url DESC, repo_id DESC, crawled_at DESC) AS from_last
    FROM top_hits
)
SELECT 'java' AS project, owner_login AS repository_owner, name AS repository_name,
       'language:Java,sort:stars-desc:archived=False' AS query_string, TIMESTAMP '2027-01-01 00:00:00' AS query_timestamp, ssh_url AS clone_url
FROM ranked WHERE from_last = 1
