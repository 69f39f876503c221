--uses-preamble
, s AS (SELECT hall, year, sum(enrolled) AS e, sum(capacity) AS c FROM kept WHERE profile = 'utilization' GROUP BY hall, year)
, t AS (SELECT hall, year, CASE WHEN c <> 0 THEN CAST(e AS DOUBLE) / CAST(c AS DOUBLE) * 100 END AS v FROM s)
, d AS (
  SELECT a.hall, a.year AS from_year, a.hall || '_' || CAST(a.year AS VARCHAR) || ' - ' || b.hall || '_' || CAST(b.year AS VARCHAR) AS pair_label,
         b.v - a.v AS delta
  FROM t a JOIN t b ON a.hall = b.hall AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
  WHERE b.v - a.v IS NOT NULL
)
, ranked AS (
  SELECT 'rise' AS direction, hall, from_year, pair_label, delta,
         (SELECT count(*) FROM d x WHERE x.delta > 0 AND (x.delta > d.delta OR (x.delta = d.delta AND x.pair_label < d.pair_label))) + 1 AS rnk
  FROM d WHERE delta > 0
  UNION ALL
  SELECT 'fall', hall, from_year, pair_label, delta,
         (SELECT count(*) FROM d x WHERE x.delta < 0 AND (x.delta < d.delta OR (x.delta = d.delta AND x.pair_label < d.pair_label))) + 1
  FROM d WHERE delta < 0
)
SELECT direction, CAST(rnk AS INTEGER) AS rank, hall, from_year, pair_label, delta FROM ranked WHERE rnk <= 10
