--uses-preamble
SELECT hall, time_slot, CAST(sum(enrolled) AS BIGINT) AS enrolled
FROM kept WHERE profile = 'slot'
GROUP BY hall, time_slot
