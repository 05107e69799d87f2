-- The newest values of each repository over all snapshots, and whether the newest snapshot lacks it.
WITH usable AS (
    SELECT * FROM index_snapshots WHERE owner_login <> '' AND name <> ''
), seen AS (
    SELECT repo_id, min(snapshot_at) AS first_seen_at, max(snapshot_at) AS last_seen_at FROM usable GROUP BY repo_id
)
SELECT DISTINCT u.* EXCLUDE (snapshot_at), s.first_seen_at, s.last_seen_at,
       s.last_seen_at < (SELECT max(snapshot_at) FROM index_snapshots) AS gone
FROM seen s JOIN usable u ON u.repo_id = s.repo_id AND u.snapshot_at = s.last_seen_at
