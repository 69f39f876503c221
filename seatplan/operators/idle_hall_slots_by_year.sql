--uses-preamble
SELECT hall, time_slot, year
FROM kept WHERE profile = 'slot' AND year IS NOT NULL
GROUP BY hall, time_slot, year
HAVING sum(enrolled) = 0
