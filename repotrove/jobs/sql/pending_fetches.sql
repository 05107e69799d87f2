-- What is left to fetch for project 'python' at 2027-01-01 00:00:00 after a stopped run: tracked members never
-- attempted, and members whose retry is due under the default policy (three tries, waits of 60 s doubling).
WITH attempts AS (
    SELECT DISTINCT attempt_id, repository_owner, repository_name, attempted_at, outcome
    FROM fetch_attempts
    WHERE outcome IN ('ok', 'git_error', 'not_found', 'bad_credentials')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY repository_owner, repository_name
                                 ORDER BY attempted_at, attempt_id) AS position
    FROM attempts
), per_key AS (
    SELECT repository_owner, repository_name, count(*) AS m, max(attempted_at) AS last_at,
           min(position) FILTER (WHERE outcome <> 'git_error') AS decided_position,
           arg_min(outcome, position) FILTER (WHERE outcome <> 'git_error') AS decided_outcome
    FROM numbered
    WHERE position <= 3
    GROUP BY ALL
), status AS (
    SELECT repository_owner, repository_name, coalesce(decided_position, m) AS attempts,
           CASE WHEN decided_position IS NOT NULL THEN decided_outcome WHEN m < 3 THEN 'retry' ELSE 'exhausted' END
               AS status,
           CASE WHEN decided_position IS NULL AND m < 3 THEN last_at + to_seconds(60 * (1 << (m - 1))) END
               AS next_attempt_at
    FROM per_key
), candidates AS (
    SELECT r.repository_owner, r.repository_name, r.repository_path, r.clone_url
    FROM (SELECT DISTINCT project, repository_owner, repository_name FROM projects) p
    JOIN (SELECT DISTINCT * FROM repositories) r
      ON r.repository_owner = p.repository_owner AND r.repository_name = p.repository_name
    WHERE p.project = 'python'
)
SELECT c.repository_owner, c.repository_name, c.repository_path, c.clone_url, coalesce(s.attempts, 0) AS attempts,
       s.status
FROM candidates c
LEFT JOIN status s ON s.repository_owner = c.repository_owner AND s.repository_name = c.repository_name
WHERE s.status IS NULL OR (s.status = 'retry' AND s.next_attempt_at <= TIMESTAMP '2027-01-01 00:00:00')
