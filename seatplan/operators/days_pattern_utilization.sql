--uses-preamble
, t AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',')[7] AS days, time_slot,
         CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(capacity) AS BIGINT) AS capacity
  FROM kept WHERE profile = 'utilization' GROUP BY 1, 2
)
SELECT days, time_slot, enrolled, capacity,
       CASE WHEN capacity <> 0 THEN CAST(enrolled AS DOUBLE) / CAST(capacity AS DOUBLE) * 100 END AS utilization_pct
FROM t
