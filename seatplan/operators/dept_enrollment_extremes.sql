--uses-preamble
, t AS (SELECT dept, year, sum(enrolled) AS v FROM kept WHERE profile = 'dept' GROUP BY dept, year)
, d AS (SELECT a.dept, a.year AS from_year, b.year AS to_year,
       a.dept || '_' || CAST(a.year AS VARCHAR) || ' - ' || b.dept || '_' || CAST(b.year AS VARCHAR) AS pair_label,
       CAST(b.v - a.v AS BIGINT) AS delta
FROM t a JOIN t b ON a.dept = b.dept AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
)
, m AS (
  SELECT max(CASE WHEN delta > 0 THEN delta END) AS mi, min(CASE WHEN delta < 0 THEN delta END) AS md, count(*) AS n
  FROM d
)
SELECT coalesce(mi, 0) AS max_increase,
       coalesce((SELECT min_by(b.pair_label, b.pair_label) FROM d b WHERE b.delta = m.mi), '') AS max_increase_at,
       coalesce(md, 0) AS max_decrease,
       coalesce((SELECT min_by(b.pair_label, b.pair_label) FROM d b WHERE b.delta = m.md), '') AS max_decrease_at
FROM m WHERE n > 0
