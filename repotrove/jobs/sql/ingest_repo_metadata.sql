-- Index rows kept by ingestion: a usable owner and name, exact copies collapsed, every other observation kept.
SELECT DISTINCT * FROM repo_metadata
WHERE owner_login IS NOT NULL AND owner_login <> '' AND name IS NOT NULL AND name <> ''
