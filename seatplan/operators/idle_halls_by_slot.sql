--uses-preamble
, idle AS (
  SELECT hall, time_slot FROM kept WHERE profile = 'slot'
  GROUP BY hall, time_slot HAVING sum(enrolled) = 0
)
SELECT time_slot, CAST(count(*) AS BIGINT) AS idle_halls FROM idle GROUP BY time_slot
