-- Repositories held by two or more projects, with those projects in code point order.
SELECT repository_owner, repository_name, count(DISTINCT project) AS project_count,
       list_sort(list(DISTINCT project)) AS projects
FROM projects
GROUP BY ALL
HAVING count(DISTINCT project) >= 2
