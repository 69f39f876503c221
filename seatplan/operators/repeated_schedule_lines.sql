SELECT value, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM section_lines
GROUP BY value
HAVING count(*) >= 2
