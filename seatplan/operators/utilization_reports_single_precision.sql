--uses-preamble
, lines AS (SELECT hall, year, CAST(enrolled AS BIGINT) AS enrolled, CAST(capacity AS BIGINT) AS capacity FROM kept WHERE profile = 'utilization'),
sums AS (
  SELECT 'cumulative_by_year' AS report, NULL AS hall, g.year, sum(l.enrolled) AS enrolled, sum(l.capacity) AS capacity
  FROM (SELECT DISTINCT year FROM lines) g JOIN (SELECT year, sum(enrolled) AS enrolled, sum(capacity) AS capacity FROM lines GROUP BY ALL) l
    ON l.year <= g.year GROUP BY ALL
  UNION ALL
  SELECT 'cumulative_by_hall', g.hall, NULL, sum(l.enrolled), sum(l.capacity)
  FROM (SELECT DISTINCT hall FROM lines) g JOIN (SELECT hall, sum(enrolled) AS enrolled, sum(capacity) AS capacity FROM lines GROUP BY ALL) l
    ON encode(l.hall) <= encode(g.hall) GROUP BY ALL
  UNION ALL
  SELECT 'by_hall_year', hall, year, sum(enrolled), sum(capacity) FROM lines GROUP BY ALL
)
SELECT report, hall, year, CAST(enrolled AS BIGINT) AS enrolled, CAST(capacity AS BIGINT) AS capacity,
       CASE WHEN capacity <> 0 THEN CAST(CAST(CAST(enrolled AS FLOAT) / CAST(capacity AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)
            WHEN enrolled = 0 THEN CAST('nan' AS FLOAT)
            WHEN enrolled > 0 THEN CAST('inf' AS FLOAT) ELSE CAST('-inf' AS FLOAT) END AS utilization_pct
FROM sums
