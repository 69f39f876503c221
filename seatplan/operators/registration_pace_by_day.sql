WITH events AS (SELECT DISTINCT * FROM enrollment_feed),
days AS (SELECT DISTINCT semester, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM events),
states AS (
  SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS since,
         CAST(lead(event_time) OVER (PARTITION BY class_nbr ORDER BY event_time, event_id) AT TIME ZONE 'UTC' AS DATE) AS until
  FROM events
)
SELECT d.semester, d.event_date, count(s.class_nbr) AS sections,
       CAST(coalesce(sum(s.enrolled), 0) AS BIGINT) AS enrolled, CAST(coalesce(sum(s.capacity), 0) AS BIGINT) AS capacity
FROM days d LEFT JOIN states s
  ON s.op = 'upsert' AND s.semester = d.semester AND s.since <= d.event_date AND (s.until IS NULL OR s.until > d.event_date)
GROUP BY ALL
