-- Every index row the python preset matches, repeats included.
SELECT repo_id, owner_login, name, ssh_url, language, stars, archived, crawled_at
FROM repo_metadata
WHERE lower(language) = 'python' AND archived = false
