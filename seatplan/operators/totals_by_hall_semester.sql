--uses-preamble
SELECT hall, semester, CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(capacity) AS BIGINT) AS capacity
FROM kept WHERE profile = 'utilization'
GROUP BY hall, semester
