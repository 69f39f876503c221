--uses-preamble
, t AS (SELECT hall, year, sum(capacity) AS v FROM kept WHERE profile = 'capacity' GROUP BY hall, year)
SELECT a.hall, a.year AS from_year, b.year AS to_year,
       a.hall || '::' || CAST(a.year AS VARCHAR) || ' - ' || b.hall || '::' || CAST(b.year AS VARCHAR) AS pair_label,
       CAST(b.v - a.v AS BIGINT) AS delta
FROM t a JOIN t b ON a.hall = b.hall AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
