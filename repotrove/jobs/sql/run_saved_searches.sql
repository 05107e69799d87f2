WITH current AS (
    SELECT * FROM repo_metadata QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) = 1
), terms AS (
    SELECT run_id, string_split(term, ':')[1] AS kind, lower(replace(substr(term, strpos(term, ':') + 1), '"', '')) AS value
    FROM (SELECT run_id, unnest(regexp_extract_all(query_string, '[^ :]+:("[^"]+"|[^ "]+)')) AS term FROM search_runs)
), matches AS (
    SELECT r.run_id, r.project, r.head, c.owner_login, c.name, c.ssh_url,
           row_number() OVER (PARTITION BY r.run_id ORDER BY c.stars DESC, c.owner_login, c.name, c.ssh_url, c.repo_id) AS position
    FROM search_runs r CROSS JOIN current c
    WHERE r.run_id IN (SELECT run_id FROM terms) AND NOT EXISTS (
        SELECT 1 FROM terms t WHERE t.run_id = r.run_id AND NOT coalesce(CASE t.kind
            WHEN 'language' THEN lower(c.language) = t.value
            WHEN 'topic' THEN list_contains(list_transform(c.topics, lambda x: lower(x)), t.value)
            WHEN 'archived' THEN c.archived = (t.value = 'true')
            WHEN 'fork' THEN c.is_fork = (t.value = 'true')
            WHEN 'stars' THEN CASE
                WHEN t.value LIKE '>=%' THEN c.stars >= CAST(substr(t.value, 3) AS BIGINT)
                WHEN t.value LIKE '<=%' THEN c.stars <= CAST(substr(t.value, 3) AS BIGINT)
                WHEN t.value LIKE '>%' THEN c.stars > CAST(substr(t.value, 2) AS BIGINT)
                WHEN t.value LIKE '<%' THEN c.stars < CAST(substr(t.value, 2) AS BIGINT)
                ELSE c.stars = CAST(t.value AS BIGINT) END
            ELSE t.kind = 'sort' END, FALSE))
)
SELECT run_id, project, position, owner_login AS repository_owner, name AS repository_name, ssh_url AS clone_url
FROM matches WHERE position <= head
