--uses-preamble
, s AS (SELECT hall, year, sum(enrolled) AS e, sum(capacity) AS c FROM kept WHERE profile = 'utilization' GROUP BY hall, year),
t AS (SELECT hall, year, CASE WHEN c <> 0 THEN CAST(e AS DOUBLE) / CAST(c AS DOUBLE) * 100 END AS v FROM s)
, d AS (SELECT a.hall, a.year AS from_year, b.year AS to_year,
       a.hall || '_' || CAST(a.year AS VARCHAR) || ' - ' || b.hall || '_' || CAST(b.year AS VARCHAR) AS pair_label,
       b.v - a.v AS delta
FROM t a JOIN t b ON a.hall = b.hall AND CAST(b.year AS BIGINT) = CAST(a.year AS BIGINT) + 1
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
