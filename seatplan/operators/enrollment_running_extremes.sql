--uses-preamble
, t AS (SELECT year, sum(enrolled) AS v FROM kept WHERE profile = 'enrollment' GROUP BY year)
, d AS (SELECT a.year AS from_year, b.year AS to_year,
       CAST(a.year AS VARCHAR) || ' - ' || CAST(b.year AS VARCHAR) AS pair_label,
       CAST(b.v - a.v AS BIGINT) AS delta
FROM t a JOIN t b ON CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
)
, r AS (
  SELECT a.from_year, a.to_year, a.pair_label, a.delta,
         max(CASE WHEN b.delta > 0 THEN b.delta END) AS mi,
         min(CASE WHEN b.delta < 0 THEN b.delta END) AS md
  FROM d a JOIN d b ON b.pair_label <= a.pair_label
  GROUP BY a.from_year, a.to_year, a.pair_label, a.delta
)
SELECT from_year, to_year, pair_label, delta,
       coalesce(mi, 0) AS max_increase,
       coalesce((SELECT min_by(b.from_year, b.pair_label) FROM d b WHERE b.pair_label <= r.pair_label AND b.delta = r.mi), 0) AS max_increase_at,
       coalesce(md, 0) AS max_decrease,
       coalesce((SELECT min_by(b.from_year, b.pair_label) FROM d b WHERE b.pair_label <= r.pair_label AND b.delta = r.md), 0) AS max_decrease_at
FROM r
