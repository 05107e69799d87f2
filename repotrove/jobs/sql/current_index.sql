-- The latest observation of each repository in the index.
SELECT * FROM repo_metadata
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) = 1
