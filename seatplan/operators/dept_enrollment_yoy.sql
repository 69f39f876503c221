--uses-preamble
, t AS (SELECT dept, year, sum(enrolled) AS v FROM kept WHERE profile = 'dept' GROUP BY dept, year)
SELECT a.dept, a.year AS from_year, b.year AS to_year,
       a.dept || '_' || CAST(a.year AS VARCHAR) || ' - ' || b.dept || '_' || CAST(b.year AS VARCHAR) AS pair_label,
       CAST(b.v - a.v AS BIGINT) AS delta
FROM t a JOIN t b ON a.dept = b.dept AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
