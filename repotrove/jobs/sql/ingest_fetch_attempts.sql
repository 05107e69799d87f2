-- The clean attempt log: one row per attempt with a known outcome.
SELECT DISTINCT * FROM fetch_attempts
WHERE outcome IN ('ok', 'git_error', 'not_found', 'bad_credentials')
