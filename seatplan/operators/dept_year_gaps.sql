--uses-preamble
, t AS (SELECT DISTINCT dept, year FROM kept WHERE profile = 'dept')
, n AS (
  SELECT a.dept, a.year, (SELECT min(b.year) FROM t b WHERE b.dept = a.dept AND b.year > a.year) AS next_year
  FROM t a
)
SELECT dept, year, next_year, CAST(next_year - year - 1 AS INTEGER) AS missing_years
FROM n WHERE next_year > CAST(year AS BIGINT) + 1
