-- Staging rows of every run: hits within head, the highest-ranked one per run and (owner, name).
WITH usable AS (
    SELECT h.*, r.project, r.query_string AS run_query
    FROM hits h JOIN search_runs r USING (run_id)
    WHERE h.hit_rank <= greatest(r.head, 0) AND h.owner_login IS NOT NULL AND h.name IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, owner_login, name ORDER BY hit_rank DESC) AS from_last
    FROM usable
)
SELECT run_id, project, owner_login AS repository_owner, name AS repository_name, run_query AS query_string,
       fetched_at AS query_timestamp, ssh_url AS clone_url
FROM ranked WHERE from_last = 1
