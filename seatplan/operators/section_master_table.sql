--uses-preamble
SELECT split_part(value, ',', 1) AS class_nbr, year, lower(regexp_split_to_array(semester, '[ \t\n\x0B\f\r]+')[1]) AS term,
       min(dept) AS dept, max(enrolled) AS enrolled, max(capacity) AS capacity,
       count(DISTINCT (location, string_split(value, ',')[7], time_slot)) AS meetings, count(*) AS lines
FROM parsed
WHERE n_fields = 11 AND year IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL
GROUP BY ALL
