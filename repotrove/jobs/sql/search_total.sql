SELECT 'l''équipe "data viz"' AS project,
       'language = ''R'' OR language = ''Jupyter Notebook''' AS query_string,
       count(*) AS matches
FROM repo_metadata
WHERE language = 'R' OR language = 'Jupyter Notebook'
