-- Repositories whose first 3 known attempts all ended in git_error, with the time, worker and message of the third.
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
)
SELECT n.repository_owner, n.repository_name, n.position AS attempts, n.attempted_at AS last_attempted_at,
       n.worker AS last_worker, n.message AS last_message
FROM numbered n
JOIN spent s ON s.repository_owner = n.repository_owner AND s.repository_name = n.repository_name
WHERE n.position = 3
