--uses-preamble
, t AS (
  SELECT year, sum(enrolled) AS enrolled, sum(capacity) AS capacity
  FROM kept WHERE profile = 'utilization' GROUP BY year
), c AS (
  SELECT a.year, CAST(sum(b.enrolled) AS BIGINT) AS enrolled, CAST(sum(b.capacity) AS BIGINT) AS capacity
  FROM t a JOIN t b ON b.year <= a.year GROUP BY a.year
)
SELECT year, enrolled, capacity,
       CASE WHEN capacity <> 0 THEN CAST(enrolled AS DOUBLE) / CAST(capacity AS DOUBLE) * 100 END AS utilization_pct
FROM c
