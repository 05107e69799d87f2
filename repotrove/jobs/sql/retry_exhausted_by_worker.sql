-- Per worker of the last counted attempt of a repository whose first 3 known attempts all ended in git_error: how
-- many such repositories, and the most common non-NULL last message (ties to the smallest message) with its count.
WITH attempts AS (
    SELECT DISTINCT attempt_id, repository_owner, repository_name, attempted_at, outcome, worker, message
    FROM fetch_attempts
    WHERE outcome IN ('ok', 'git_error', 'not_found', 'bad_credentials')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY repository_owner, repository_name
                                 ORDER BY attempted_at, attempt_id) AS position
    FROM attempts
), spent AS (
    SELECT repository_owner, repository_name
    FROM numbered
    WHERE position <= 3
    GROUP BY ALL
    HAVING count(*) = 3 AND bool_and(outcome = 'git_error')
), last AS (
    SELECT n.worker, n.message
    FROM numbered n
    JOIN spent s ON s.repository_owner = n.repository_owner AND s.repository_name = n.repository_name
    WHERE n.position = 3
), per_message AS (
    SELECT worker, message, count(*) AS n FROM last GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY worker ORDER BY n DESC, message) AS r
    FROM per_message WHERE message IS NOT NULL
)
SELECT p.worker, CAST(sum(p.n) AS BIGINT) AS exhausted,
       max(r.message) AS top_message, max(r.n) AS top_message_count
FROM per_message p
LEFT JOIN ranked r ON r.worker IS NOT DISTINCT FROM p.worker AND r.r = 1
     AND r.message IS NOT DISTINCT FROM p.message
GROUP BY p.worker
