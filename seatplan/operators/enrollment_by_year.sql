--uses-preamble
SELECT year, CAST(sum(enrolled) AS BIGINT) AS enrolled
FROM kept WHERE profile = 'enrollment'
GROUP BY year
