--uses-preamble
, t AS (SELECT dept, year, CAST(sum(enrolled) AS BIGINT) AS enrolled FROM kept WHERE profile = 'dept' GROUP BY dept, year)
, y AS (SELECT year, CAST(sum(enrolled) AS BIGINT) AS year_total FROM t GROUP BY year)
SELECT t.dept, t.year, t.enrolled, y.year_total,
       CASE WHEN y.year_total <> 0 THEN CAST(t.enrolled AS DOUBLE) / CAST(y.year_total AS DOUBLE) * 100 END AS share_pct
FROM t JOIN y ON t.year = y.year
