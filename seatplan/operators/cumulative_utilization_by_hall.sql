--uses-preamble
, t AS (
  SELECT hall, sum(enrolled) AS enrolled, sum(capacity) AS capacity
  FROM kept WHERE profile = 'utilization' GROUP BY hall
), c AS (
  SELECT a.hall, CAST(sum(b.enrolled) AS BIGINT) AS enrolled, CAST(sum(b.capacity) AS BIGINT) AS capacity
  FROM t a JOIN t b ON b.hall <= a.hall GROUP BY a.hall
)
SELECT hall, enrolled, capacity,
       CASE WHEN capacity <> 0 THEN CAST(enrolled AS DOUBLE) / CAST(capacity AS DOUBLE) * 100 END AS utilization_pct
FROM c
