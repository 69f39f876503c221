--uses-preamble
, t AS (SELECT year, sum(enrolled) AS v FROM kept WHERE profile = 'enrollment' GROUP BY year)
, d AS (SELECT a.year AS from_year, b.year AS to_year,
       CAST(a.year AS VARCHAR) || ' - ' || CAST(b.year AS VARCHAR) AS pair_label,
       CAST(b.v - a.v AS BIGINT) AS delta
FROM t a JOIN t b ON CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
)
, m AS (
  SELECT max(CASE WHEN delta > 0 THEN delta END) AS mi, min(CASE WHEN delta < 0 THEN delta END) AS md, count(*) AS n
  FROM d
)
SELECT coalesce(mi, 0) AS max_increase,
       coalesce((SELECT min_by(b.from_year, b.pair_label) FROM d b WHERE b.delta = m.mi), 0) AS max_increase_at,
       coalesce(md, 0) AS max_decrease,
       coalesce((SELECT min_by(b.from_year, b.pair_label) FROM d b WHERE b.delta = m.md), 0) AS max_decrease_at
FROM m WHERE n > 0
