--uses-preamble
SELECT year, hall, dept, time_slot, count(DISTINCT (split_part(value, ',', 1), semester)) AS sections,
       CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(capacity) AS BIGINT) AS capacity,
       CASE WHEN sum(capacity) <> 0 THEN 100.0 * sum(enrolled) / sum(capacity) END AS utilization_pct
FROM kept WHERE profile = 'utilization'
GROUP BY CUBE (year, hall, dept, time_slot)
HAVING count(*) > 0
