--uses-preamble
, t AS (SELECT hall, year, sum(capacity) AS v FROM kept WHERE profile = 'capacity' GROUP BY hall, year)
, starts AS (
  SELECT a.hall, a.year AS first_year FROM t a
  WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.hall = a.hall AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) - 1)
)
, ends AS (
  SELECT a.hall, a.year AS last_year FROM t a
  WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.hall = a.hall AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1)
)
, runs AS (
  SELECT s.hall, s.first_year, (SELECT min(e.last_year) FROM ends e WHERE e.hall = s.hall AND e.last_year >= s.first_year) AS last_year
  FROM starts s
)
SELECT r.hall, r.first_year, r.last_year, CAST(r.last_year - r.first_year + 1 AS INTEGER) AS years,
       (SELECT CAST(sum(t.v) AS BIGINT) FROM t WHERE t.hall = r.hall AND t.year BETWEEN r.first_year AND r.last_year) AS capacity
FROM runs r
