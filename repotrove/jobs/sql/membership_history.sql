WITH runs AS (
    SELECT run_id, project, started_at, greatest(head, 0) AS head,
           row_number() OVER in_order AS number, lead(started_at) OVER in_order AS next_at
    FROM search_runs WINDOW in_order AS (PARTITION BY project ORDER BY started_at, run_id)
), returned AS (
    SELECT DISTINCT r.*, h.owner_login, h.name FROM runs r JOIN hits h ON h.run_id = r.run_id AND h.hit_rank <= r.head
    WHERE h.owner_login IS NOT NULL AND h.name IS NOT NULL
), series AS (
    SELECT *, number - row_number() OVER (PARTITION BY project, owner_login, name ORDER BY number) AS series FROM returned
)
SELECT project, owner_login AS repository_owner, name AS repository_name, arg_min(run_id, number) AS first_run_id,
       min(started_at) AS entered_at, last(next_at ORDER BY number) AS left_at, count(*) AS runs
FROM series GROUP BY project, owner_login, name, series
