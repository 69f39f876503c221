--uses-preamble
SELECT dept, year, CAST(sum(enrolled) AS BIGINT) AS enrolled
FROM kept WHERE profile = 'dept'
GROUP BY dept, year
