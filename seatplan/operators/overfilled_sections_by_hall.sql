--uses-preamble
SELECT hall, CAST(count(*) AS BIGINT) AS sections
FROM kept WHERE profile = 'fit' AND CAST(enrolled AS BIGINT) - capacity > 0
GROUP BY hall
