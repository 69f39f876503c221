--uses-preamble
, t AS (SELECT dept, year, sum(enrolled) AS v FROM kept WHERE profile = 'dept' GROUP BY dept, year)
, d AS (
  SELECT a.dept, a.year AS from_year, a.dept || '_' || CAST(a.year AS VARCHAR) || ' - ' || b.dept || '_' || CAST(b.year AS VARCHAR) AS pair_label,
         CAST(b.v - a.v AS BIGINT) AS delta
  FROM t a JOIN t b ON a.dept = b.dept AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
)
, ranked AS (
  SELECT 'rise' AS direction, dept, from_year, pair_label, delta,
         (SELECT count(*) FROM d x WHERE x.delta > 0 AND (x.delta > d.delta OR (x.delta = d.delta AND x.pair_label < d.pair_label))) + 1 AS rnk
  FROM d WHERE delta > 0
  UNION ALL
  SELECT 'fall', dept, from_year, pair_label, delta,
         (SELECT count(*) FROM d x WHERE x.delta < 0 AND (x.delta < d.delta OR (x.delta = d.delta AND x.pair_label < d.pair_label))) + 1
  FROM d WHERE delta < 0
)
SELECT direction, CAST(rnk AS INTEGER) AS rank, dept, from_year, pair_label, delta FROM ranked WHERE rnk <= 10
