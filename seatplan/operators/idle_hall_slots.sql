--uses-preamble
SELECT hall, time_slot
FROM kept WHERE profile = 'slot'
GROUP BY hall, time_slot
HAVING sum(enrolled) = 0
