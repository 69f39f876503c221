WITH events AS (
  SELECT DISTINCT event_id, class_nbr, event_time, capacity
  FROM enrollment_feed WHERE op = 'upsert' AND capacity IS NOT NULL
), steps AS (
  SELECT *, coalesce(CAST(capacity AS BIGINT) - lag(capacity) OVER (PARTITION BY class_nbr ORDER BY event_time, event_id), 0) AS step
  FROM events
)
SELECT class_nbr, CAST(count(*) FILTER (step <> 0) AS BIGINT) AS changes,
       CAST(sum(greatest(step, 0)) AS BIGINT) AS seats_added, CAST(sum(greatest(-step, 0)) AS BIGINT) AS seats_removed,
       arg_min(capacity, (event_time, event_id)) AS first_capacity, arg_max(capacity, (event_time, event_id)) AS last_capacity
FROM steps GROUP BY class_nbr
