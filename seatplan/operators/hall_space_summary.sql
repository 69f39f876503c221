--uses-preamble
, seats AS (SELECT hall, CAST(sum(capacity) AS BIGINT) AS seats_offered FROM kept WHERE profile = 'capacity' GROUP BY hall)
, util AS (
  SELECT hall, CASE WHEN sum(capacity) <> 0 THEN CAST(sum(enrolled) AS DOUBLE) / CAST(sum(capacity) AS DOUBLE) * 100 END AS utilization_pct
  FROM kept WHERE profile = 'utilization' GROUP BY hall
)
, under AS (SELECT hall, count(*) AS n FROM kept WHERE profile = 'fit' AND CAST(capacity AS BIGINT) - enrolled > 15 GROUP BY hall)
, over AS (SELECT hall, count(*) AS n FROM kept WHERE profile = 'fit' AND CAST(enrolled AS BIGINT) - capacity > 0 GROUP BY hall)
, idle AS (
  SELECT hall, count(*) AS n FROM (
    SELECT hall, time_slot FROM kept WHERE profile = 'slot' GROUP BY hall, time_slot HAVING sum(enrolled) = 0
  ) GROUP BY hall
)
, halls AS (
  SELECT hall FROM seats UNION SELECT hall FROM util UNION SELECT hall FROM under
  UNION SELECT hall FROM over UNION SELECT hall FROM idle
)
SELECT h.hall, s.seats_offered, u.utilization_pct,
       CAST(coalesce(un.n, 0) AS BIGINT) AS underused_sections,
       CAST(coalesce(ov.n, 0) AS BIGINT) AS overfilled_sections,
       CAST(coalesce(i.n, 0) AS BIGINT) AS idle_slots
FROM halls h
LEFT JOIN seats s ON s.hall = h.hall
LEFT JOIN util u ON u.hall = h.hall
LEFT JOIN under un ON un.hall = h.hall
LEFT JOIN over ov ON ov.hall = h.hall
LEFT JOIN idle i ON i.hall = h.hall
