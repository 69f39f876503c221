--uses-preamble
SELECT hall, time_slot, year, CAST(sum(enrolled) AS BIGINT) AS enrolled
FROM kept WHERE profile = 'slot' AND year IS NOT NULL
GROUP BY hall, time_slot, year
