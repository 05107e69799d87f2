-- Recorded search hits that can be staged: owner and name present and a known run.
SELECT DISTINCT h.* FROM hits h
WHERE h.owner_login IS NOT NULL AND h.name IS NOT NULL
  AND EXISTS (SELECT 1 FROM search_runs r WHERE r.run_id = h.run_id)
