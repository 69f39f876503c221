--uses-preamble
SELECT hall, year, CAST(sum(capacity) AS BIGINT) AS capacity
FROM kept WHERE profile = 'capacity'
GROUP BY hall, year
