--uses-preamble
SELECT hall, CAST(count(*) AS BIGINT) AS sections
FROM kept WHERE profile = 'fit' AND CAST(capacity AS BIGINT) - enrolled > 15
GROUP BY hall
