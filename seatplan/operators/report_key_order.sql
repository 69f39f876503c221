--uses-preamble
, t AS (SELECT dept, year FROM kept WHERE profile = 'dept' GROUP BY dept, year)
, k AS (SELECT dept, year, dept || '_' || CAST(year AS VARCHAR) AS report_key FROM t)
SELECT a.dept, a.year, a.report_key, CAST((SELECT count(*) FROM k b WHERE b.report_key <= a.report_key) AS BIGINT) AS position
FROM k a
