--uses-preamble
, t AS (SELECT year, sum(enrolled) AS v FROM kept WHERE profile = 'enrollment' GROUP BY year)
SELECT a.year AS from_year, b.year AS to_year,
       CAST(a.year AS VARCHAR) || ' - ' || CAST(b.year AS VARCHAR) AS pair_label,
       CAST(b.v - a.v AS BIGINT) AS delta
FROM t a JOIN t b ON CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
