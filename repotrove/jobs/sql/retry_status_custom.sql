-- Each repository's retry status from the attempt log: the first 5 known attempts decide; after n straight git errors
-- the next try is due 30 * 2^(n-1) seconds after the last, until 5 tries are spent.
WITH attempts AS (
    SELECT DISTINCT attempt_id, repository_owner, repository_name, attempted_at, outcome
    FROM fetch_attempts
    WHERE outcome IN ('ok', 'git_error', 'not_found', 'bad_credentials')
), considered AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY attempted_at, attempt_id) <= 5
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY repository_owner, repository_name
                                 ORDER BY attempted_at, attempt_id) AS position
    FROM considered
), per_key AS (
    SELECT repository_owner, repository_name, count(*) AS m, max(attempted_at) AS last_at,
           min(position) FILTER (WHERE outcome <> 'git_error') AS decided_position,
           arg_min(outcome, position) FILTER (WHERE outcome <> 'git_error') AS decided_outcome
    FROM numbered
    GROUP BY ALL
)
SELECT repository_owner, repository_name, coalesce(decided_position, m) AS attempts,
       CASE WHEN decided_position IS NOT NULL THEN decided_outcome WHEN m < 5 THEN 'retry' ELSE 'exhausted' END AS status,
       CASE WHEN decided_position IS NULL AND m < 5 THEN last_at + to_seconds(30 * (1 << (m - 1))) END AS next_attempt_at
FROM per_key
